SELECT 'country_lines' AS source, line_no, line, reason FROM country_reasoned WHERE reason IS NOT NULL
UNION ALL
SELECT 'country_language_lines', line_no, line, reason FROM language_reasoned WHERE reason IS NOT NULL
