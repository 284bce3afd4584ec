SELECT term, CASE match
    WHEN 'word' THEN '(?i)(^|[^\p{L}\p{N}_])' || term || '([^\p{L}\p{N}_]|$)'
    WHEN 'stem' THEN '(?i)(^|[^\p{L}\p{N}_])' || term
    ELSE term END AS pat
FROM blocked_terms
