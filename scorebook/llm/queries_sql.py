"""The corpus queries expressible in DuckDB SQL, matching every rule and window by brute force."""

from scorebook.llm.queries import BLOCKED_HOST_WORDS, URL_RULES, WINDOW_WORDS

URL_VERDICTS_SQL = f"""
    WITH urls AS (
        SELECT page_id,
               translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
               regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages)
    SELECT page_id, u.host, u.path, r.host || r.path AS rule,
           coalesce(r.verdict,
                    if(list_has_any(regexp_split_to_array(u.host, '[^a-z]+'),
                                    {list(BLOCKED_HOST_WORDS)}), 'block', 'allow')) AS verdict
    FROM urls u
    LEFT JOIN (VALUES {", ".join(map(str, URL_RULES))}) r(verdict, host, path)
      ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""

REPEATED_PASSAGES_SQL = rf"""
    WITH texts AS (
        SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    windows AS (
        SELECT doc_id, place, word,
               if(count(*) OVER w = {WINDOW_WORDS}, string_agg(word, ' ') OVER w, NULL) AS passage
        FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
              FROM texts)
        WINDOW w AS (PARTITION BY doc_id ORDER BY place
                     ROWS BETWEEN CURRENT ROW AND {WINDOW_WORDS - 1} FOLLOWING)),
    judged AS (
        SELECT doc_id, place, word,
               max(copies) OVER (PARTITION BY doc_id ORDER BY place
                                 ROWS {WINDOW_WORDS - 1} PRECEDING) > 1 AS removed
        FROM (SELECT *, count(passage) OVER (PARTITION BY passage) AS copies FROM windows))
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (WHERE removed) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (WHERE NOT removed), ''))
               AS kept_sha256
    FROM documents LEFT JOIN judged USING (doc_id)
    GROUP BY doc_id"""
