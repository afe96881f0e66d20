WITH t AS (
    SELECT source, len(list_filter(regexp_split_to_array(coalesce(text, ''), '[ \n]'), lambda x: x <> '')) AS tokens FROM documents
)
SELECT source, count(*) AS documents, sum(tokens)::BIGINT AS tokens, sum(tokens) / nullif((SELECT sum(tokens) FROM t), 0) AS token_share
FROM t GROUP BY source
