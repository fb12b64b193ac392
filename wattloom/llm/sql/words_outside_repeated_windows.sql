WITH runs AS (
    SELECT doc_id, place,
           string_agg(word, ' ') OVER (
               PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS run
    FROM placed_words QUALIFY place + 19 <= n_words
), later AS (
    SELECT doc_id, place FROM runs QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1
), covered AS (
    SELECT DISTINCT doc_id, place + step AS place FROM later, range(20) AS steps(step)
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM placed_words ANTI JOIN covered USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM document_words LEFT JOIN kept USING (doc_id)
