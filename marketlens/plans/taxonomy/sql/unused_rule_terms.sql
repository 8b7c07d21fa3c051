WITH terms AS (
    SELECT DISTINCT rule_id, CAST(place - 1 AS INTEGER) AS group_index, unnest(terms) AS term
    FROM (
        SELECT rule_id, unnest(word_groups) AS terms, generate_subscripts(word_groups, 1) AS place
        FROM title_rules
    )
),
uses AS (
    SELECT *, [
        lower(t) FOR t IN regexp_extract_all(term, '[\pL\pM\pN]+(?:[''‘’][\pL\pM\pN]+)*')
    ] IN (SELECT run FROM title_runs) AS is_used
    FROM terms
    WHERE term IS NOT NULL
)
SELECT rule_id, group_index, term,
       NOT bool_or(is_used) OVER own_group AS blocks_group_rule,
       NOT bool_or(is_used OR NOT regexp_matches(term, '[\pL\pM\pN]')) OVER own_group
           AS blocks_phrase_rule
FROM uses
WINDOW own_group AS (PARTITION BY rule_id, group_index)
QUALIFY NOT is_used
