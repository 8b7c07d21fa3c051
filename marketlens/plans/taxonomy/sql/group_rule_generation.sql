SELECT rule_id, len(flatten(terms)) AS term_count,
       'title:' || if(len(terms) = 1, written, '(' || written || ')') AS rule_text
FROM (
    SELECT *,
           array_to_string(['(' || array_to_string(g, ' OR ') || ')' FOR g IN terms], ' ') written
    FROM keyword_sets
)
