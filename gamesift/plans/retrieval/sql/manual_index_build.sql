WITH lines AS (
    SELECT document_id, file_name, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT *, string_split(body, e'\n') AS parts FROM workspace_docs WHERE kind = 'manual')
), sections AS (
    SELECT document_id, file_name, headings, arg_min(line, number) AS first_line,
           trim(string_agg(line, e'\n' ORDER BY number), e' \t\r\n') AS content
    FROM (SELECT *, count(*) FILTER (line LIKE '#%') OVER (PARTITION BY document_id ORDER BY number) AS headings
        FROM lines)
    GROUP BY ALL
)
SELECT document_id, (row_number() OVER (PARTITION BY document_id ORDER BY headings) - 1)::INT AS section_index,
       replace(file_name, '.md', '') || '_' || section_index AS chunk_id,
       if(headings = 0, 'Introduction', trim(ltrim(first_line, '#'), e' \t\r\n')) AS title,
       if(headings = 0, 0, length(first_line) - length(ltrim(first_line, '#')))::INT AS heading_level, content
FROM sections
WHERE content <> ''
