WITH flagged AS (
    SELECT synced.*, index_space,
           concat_ws(', ', if(synced.is_partition, 'PARTITION', NULL), if(synced.is_cluster, 'CLUSTER', NULL),
                     if(synced.is_primary_key, 'PRIMARY KEY', NULL)) AS flags
    FROM {{catalog_sync}} AS synced JOIN {{current_catalog}} USING (related_table, column_name)
    WHERE change <> 'removed' AND origin = if(change = 'added', 'live', 'stored')
), texts AS MATERIALIZED (
    SELECT *, row_number() OVER () AS number FROM (
        SELECT related_table, column_name, index_space,
               format(e'# Column: {}\n**Table:** {}\n**Type:** {}\n**Flags:** {}\n**Description:** {}',
                      column_name, related_table, column_type, if(flags = '', 'None', flags),
                      if(column_description <> '', column_description, 'No description provided yet.')) AS content
        FROM flagged
        UNION ALL BY NAME
        SELECT document_id AS question_id, index_space, body AS content FROM workspace_docs WHERE kind = 'question'
    )
), counts AS (
    SELECT number, question_id IS NULL AS is_document, index_space, ('0x' || md5(word)[:8])::BIGINT % 3072 AS place,
           count(*) AS uses
    FROM (SELECT *, unnest(regexp_extract_all(
        translate(content, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    )) AS word FROM texts)
    GROUP BY ALL
), vectors AS (
    SELECT *, sqrt(sum(uses * uses) OVER (PARTITION BY number)) AS norm FROM counts
), scores AS (
    SELECT q.number AS asked, d.number AS found, round(sum(q.uses * d.uses) / (q.norm * d.norm), 6) AS score
    FROM vectors AS q JOIN vectors AS d USING (index_space, place)
    WHERE d.is_document AND NOT q.is_document
    GROUP BY q.number, d.number, q.norm, d.norm
)
SELECT q.question_id, d.related_table, d.column_name,
       row_number() OVER (PARTITION BY asked ORDER BY score DESC, d.related_table, d.column_name)::INT AS match_rank,
       score, d.content
FROM scores JOIN texts AS q ON q.number = asked JOIN texts AS d ON d.number = found
WHERE score >= 0.3
QUALIFY match_rank <= 8
