SELECT rule_id, status, len(phrases) AS phrase_count,
       'title:(' || array_to_string(['"' || p || '"' FOR p IN phrases], ' OR ') || ')' AS rule_text
FROM checked_templates LEFT JOIN template_phrases USING (rule_id)
