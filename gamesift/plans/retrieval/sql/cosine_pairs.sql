-- Every question with every stored catalog entry, where both have a usable vector.
WITH vectors AS (
    SELECT * FROM (
        SELECT 'question' AS side, document_id AS id, index_space, embedding::DOUBLE[] AS v
        FROM workspace_docs WHERE kind = 'question'
        UNION ALL
        SELECT 'entry', catalog_id, index_space, embedding::DOUBLE[] FROM column_catalog WHERE origin = 'stored')
    WHERE len(v) = 32 AND list_count(v) = 32 AND len(list_filter(v, lambda x: x <> 0)) > 0
)
SELECT question.id AS question_id, entry.id AS catalog_id, question.index_space = entry.index_space AS in_namespace,
       list_dot_product(question.v, entry.v)
           / (sqrt(list_dot_product(question.v, question.v)) * sqrt(list_dot_product(entry.v, entry.v))) AS score
FROM vectors AS question, vectors AS entry
WHERE question.side = 'question' AND entry.side = 'entry'
