-- The distinct `event_cells` with their number of rows, and the classes of their text.
SELECT *,
       CASE WHEN text SIMILAR TO '[0-9]+' THEN 'digits'
            WHEN text SIMILAR TO '[A-Za-z]+' THEN 'letters'
            WHEN text SIMILAR TO '[[:alnum:]]+' THEN 'alphanumeric'
            WHEN text SIMILAR TO '[[:alnum:]]+(-[[:alnum:]]+)+' THEN 'hyphenated'
            WHEN text SIMILAR TO '[[:alnum:]]+(\.[[:alnum:]]+)+' THEN 'dotted' END AS text_class,
       number BETWEEN 1577836800 AND 1893456000 OR number BETWEEN 1577836800000 AND 1893456000000 AS is_epoch
FROM (SELECT *, count(*) AS occurrences FROM {{event_cells}} GROUP BY ALL)
