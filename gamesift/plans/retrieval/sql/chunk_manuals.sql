WITH windows AS (
    SELECT document_id, start_offset, substr(body, start_offset + 1, 1000) AS text,
           start_offset + 1000 < length(body) AS goes_on,
           regexp_extract(text, '(?s)^(.*)\n\n', 1) AS to_paragraph,
           regexp_extract(text, '(?s)^(.*\.) ', 1) AS to_sentence
    FROM (SELECT *, unnest(range(0, length(body), 800)) AS start_offset FROM workspace_docs WHERE kind = 'manual')
)
SELECT document_id, (row_number() OVER (PARTITION BY document_id ORDER BY start_offset) - 1)::INT AS chunk_index,
       start_offset::INT AS start_offset,
       trim(CASE WHEN goes_on AND length(to_paragraph) >= 800 THEN to_paragraph
                 WHEN goes_on AND length(to_sentence) >= 800 THEN to_sentence
                 ELSE text END, e' \t\r\n') AS chunk_text
FROM windows
WHERE chunk_text <> ''
