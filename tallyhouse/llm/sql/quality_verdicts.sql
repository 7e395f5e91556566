WITH split AS (
    SELECT
        row_number() OVER () AS row_id,
        doc_id,
        coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(
            string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')
        ) AS lines
    FROM documents
),
placed AS (
    SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
),
triples AS (
    SELECT row_id, place, word,
           lead(word, 1) OVER later AS word_2, lead(word, 2) OVER later AS word_3
    FROM placed
    WINDOW later AS (PARTITION BY row_id ORDER BY place)
),
repeated AS (
    SELECT row_id, place FROM triples
    WHERE word_3 IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY row_id, word, word_2, word_3) > 1
),
covered AS (
    SELECT row_id, count(DISTINCT place) AS n_repeat_words
    FROM (SELECT row_id, unnest([place, place + 1, place + 2]) AS place FROM repeated)
    GROUP BY row_id
),
stops AS (
    SELECT row_id, count(*) AS n_stop_words FROM placed
    -- The most frequent function words of English, German, French and Spanish.
    WHERE lower(word) IN (SELECT unnest(string_split(
        'a and are as at be by for from have in is it of on that the this to was with '
        || 'als auf das dem den der des die ein eine für im ist mit nicht sich und von zu '
        || 'au avec dans de des du en est et la le les par pas pour que qui sur un une '
        || 'al con de del el en es la las lo los no para por que se su un una y', ' '
    )))
    GROUP BY row_id
),
counts AS (
    SELECT
        doc_id,
        len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n_repeat_words, 0) AS n_repeat_words,
        coalesce(n_stop_words, 0) AS n_stop_words,
        len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals,
        len(lines) AS n_lines,
        len(list_filter(lines, lambda l: regexp_matches(l, '^\s*[-*•]\s'))) AS n_bullet_lines,
        len(list_filter(lines, lambda l: regexp_matches(l, '(\.\.\.|…)\s*$'))) AS n_ellipsis_lines
    FROM split LEFT JOIN covered USING (row_id) LEFT JOIN stops USING (row_id)
),
judged AS (
    SELECT *, list_filter([
        CASE WHEN n_words < 50 THEN 'length' END,
        CASE WHEN 2 * n_repeat_words > n_words THEN 'repetition' END,
        CASE WHEN word_chars NOT BETWEEN 3 * n_words AND 10 * n_words THEN 'word_length' END,
        CASE WHEN 10 * n_symbols > n_words THEN 'symbols' END,
        CASE WHEN 20 * n_stop_words < n_words THEN 'stop_words' END,
        CASE WHEN 5 * n_capitals > word_chars THEN 'capitals' END,
        CASE WHEN 2 * n_dup_lines > n_lines THEN 'duplicate_lines' END,
        CASE WHEN 10 * n_bullet_lines > 9 * n_lines THEN 'bullet_lines' END,
        CASE WHEN 10 * n_ellipsis_lines > 3 * n_lines THEN 'ellipsis_lines' END
    ], lambda name: name IS NOT NULL) AS failed_rules
    FROM counts
)
SELECT
    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
    len(failed_rules) = 0 AS kept,
    n_stop_words, n_capitals, n_lines, n_bullet_lines, n_ellipsis_lines, failed_rules
FROM judged
