-- uses: _blocked_patterns, _blocked_hits
SELECT show_id, title, in_title, in_description
FROM _blocked_hits
WHERE in_title OR in_description
