SELECT rule_id, len(phrases) AS phrase_count,
       'title:(' || array_to_string(['"' || p || '"' FOR p IN phrases], ' OR ') || ')' AS rule_text
FROM keyword_phrases
