WITH passages AS (
    SELECT question_id, match_rank,
           format(e'[Context {} - Source: {}, Section: {}, Relevance: {:.2f}]\n{}\n',
                  match_rank, related_table, column_name, score, coalesce(column_description, '')) AS passage
    FROM {{similarity_search}} JOIN column_catalog USING (catalog_id)
)
SELECT document_id AS question_id, count(passage)::INT AS passages,
       coalesce(string_agg(passage, e'\n---\n' ORDER BY match_rank), '') AS context
FROM workspace_docs LEFT JOIN passages ON question_id = document_id
WHERE kind = 'question'
GROUP BY document_id
