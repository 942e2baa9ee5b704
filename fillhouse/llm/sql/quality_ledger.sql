-- Each document's measurements, the rules that it fails, and the verdicts of the minimal and the standard policy.
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS w,
           [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
phrases AS (
    SELECT doc_id, unnest(range(1, len(w) - 3)) AS start,
           unnest([[w[i], w[i + 1], w[i + 2], w[i + 3], w[i + 4]] FOR i IN range(1, len(w) - 3)]) AS phrase
    FROM split
),
repeated AS (FROM phrases QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
covered AS (SELECT doc_id, count(DISTINCT start + step) AS n FROM repeated, range(5) steps(step) GROUP BY doc_id),
measured AS (
    SELECT doc_id, len(w) AS n_words, len(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
           len(lines) AS n_lines,
           len([1 FOR line IN lines IF regexp_matches(line, '^\s*[-*•‣▪]\s')]) AS n_bullet_lines,
           len([1 FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)\s*$')]) AS n_ellipsis_lines,
           len([1 FOR x IN w IF regexp_matches(x, '\pL')]) AS n_letter_words,
           len([1 FOR x IN w IF regexp_matches(x, '\p{Lu}') AND NOT regexp_matches(x, '\p{Ll}')]) AS n_upper_words,
           len([1 FOR i IN range(1, len(w)) IF w[i] = w[i + 1]]) AS n_stutters
    FROM split LEFT JOIN covered USING (doc_id)
),
judged AS (
    SELECT *, [
        if(n_words < 10, 'too_short', NULL),
        if(100 * n_repeat_words > 20 * n_words, 'repeated_phrases', NULL),
        if(100 * n_symbols > 10 * n_words, 'symbols', NULL),
        if(n_dup_lines > 1 AND 100 * n_dup_lines > 30 * n_lines, 'repeated_lines', NULL),
        if(word_chars NOT BETWEEN 2 * n_words AND 12 * n_words, 'odd_word_length', NULL),
        if(100 * n_letter_words < 70 * n_words, 'few_letters', NULL),
        if(100 * n_bullet_lines > 90 * n_lines, 'bullets', NULL),
        if(100 * n_ellipsis_lines > 30 * n_lines, 'ellipses', NULL),
        if(100 * n_upper_words > 60 * n_words, 'shouting', NULL),
        if(100 * n_stutters > 30 * n_words, 'stuttering', NULL)
    ] AS failed
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       list_count(failed[:2]) > 0 AS base_failed, list_count(failed) = 0 AS kept,
       n_lines, n_bullet_lines, n_ellipsis_lines, n_letter_words, n_upper_words, n_stutters,
       list_sum([if(failed[i + 1] IS NULL, 0, 1 << i) FOR i IN range(10)])::BIGINT AS failure_bits, 'v3' AS policy,
       coalesce(array_to_string([rule FOR rule IN failed IF rule IS NOT NULL], ','), '') AS failed_rules
FROM judged
