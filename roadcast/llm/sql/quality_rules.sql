WITH texts AS (
    SELECT doc_id, nullif(lower(trim(source)), '') AS host, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(
            string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')
        ) AS lines
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS wording
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY count(*) OVER ahead = 8
), repeated AS (
    SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, wording) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS repeat_words
    FROM repeated, range(8) AS steps(step)
    GROUP BY doc_id
), measured AS (
    SELECT doc_id, host, len(words) AS n_words, len(lines) AS n_lines,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        len(list_filter(range(1, len(words)), lambda i: words[i] = words[i + 1])) AS n_doubled,
        coalesce(repeat_words, 0) AS n_repeat_words
    FROM texts LEFT JOIN covered USING (doc_id)
), checked AS (
    SELECT *, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
        base_failed OR 10 * n_symbols > n_words OR 2 * n_dup_lines > n_lines
            OR 100 * n_doubled > 40 * n_words
            OR word_chars NOT BETWEEN 2 * n_words AND 15 * n_words AS rules_failed
    FROM measured
), hosts AS (
    SELECT host, count(*) AS n, count(*) FILTER (rules_failed) AS failures
    FROM checked WHERE host IS NOT NULL GROUP BY host
), moments AS (
    SELECT avg(failures / n) AS mean, var_samp(failures / n) AS variance, avg(1 / n) AS noise
    FROM hosts
), prior AS (
    SELECT mean, (variance / (mean * (1 - mean)) - noise) / (1 - noise) AS dispersion,
        CASE WHEN variance > 0 AND noise < 1 AND dispersion > 0
            THEN least(greatest(1 / dispersion - 1, 2), 1000) ELSE 1000 END AS weight
    FROM moments
), verdicts AS (
    SELECT host, (failures + mean * weight) / (n + weight) AS rate,
        rate > 0.5 AND rate - 2 * sqrt(rate * (1 - rate) / (n + weight + 1)) > mean AS rejected
    FROM hosts, prior
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT rules_failed AND rejected IS NOT TRUE AS kept, rules_failed, host,
    rate AS host_failure_rate, rejected IS TRUE AS host_rejected
FROM checked LEFT JOIN verdicts USING (host)
