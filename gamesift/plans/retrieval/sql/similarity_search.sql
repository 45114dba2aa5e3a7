SELECT question_id, catalog_id,
       row_number() OVER (PARTITION BY question_id ORDER BY score DESC, catalog_id)::INT AS match_rank, score
FROM {{cosine_pairs}}
WHERE in_namespace
QUALIFY match_rank <= 8 AND score >= 0.3
