-- uses: _blocked_patterns
-- Per catalogue row: whether title or description holds a blocked term.
-- Word edges are string ends or characters other than letters, digits and underscore.
SELECT c.*,
  EXISTS (SELECT 1 FROM _blocked_patterns b WHERE regexp_matches(coalesce(c.title, ''), b.pat)) AS in_title,
  EXISTS (SELECT 1 FROM _blocked_patterns b WHERE regexp_matches(coalesce(c.description, ''), b.pat)) AS in_description
FROM catalogue c
