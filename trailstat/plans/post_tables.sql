-- Blog tables stated in portable DuckDB SQL over the landed tables post_listings, post_bodies
-- and stopword_lists. Each block between "-- name:" markers is one table; later blocks may
-- refer to earlier ones by name.

-- name: items
SELECT blog_id, post_id, title, published, updated, selfLink
FROM (SELECT blog_id, it.id AS post_id, it.title AS title, it.published AS published,
             it.updated AS updated, it.selfLink AS selfLink,
             row_number() OVER (PARTITION BY it.id ORDER BY fetched_at DESC) AS rn
      FROM (SELECT blog_id, fetched_at, unnest(items) AS it FROM post_listings) x) y
WHERE rn = 1

-- name: bodies
SELECT selfLink, content
FROM (SELECT *, row_number() OVER (PARTITION BY selfLink ORDER BY fetched_at DESC) AS rn FROM post_bodies) b
WHERE rn = 1 AND content IS NOT NULL

-- name: posts
SELECT i.blog_id, i.post_id, i.selfLink, i.title, i.published, b.content
FROM items i JOIN bodies b ON i.selfLink = b.selfLink

-- name: stripped
SELECT *, regexp_split_to_array(t, '&#[0-9]+;') AS parts, regexp_extract_all(t, '&#([0-9]+);', 1) AS codes
FROM (SELECT *,
        replace(replace(replace(replace(replace(replace(replace(replace(
          regexp_replace(
            regexp_replace(
              regexp_replace(
                regexp_replace(content, '(?is)<script\b[^>]*>.*?</script\s*>', '', 'g'),
                '(?is)<style\b[^>]*>.*?</style\s*>', '', 'g'),
              '(?s)<!--.*?-->', '', 'g'),
            '(?s)<[^>]*>', ' ', 'g'),
          '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&nbsp;', ' '),
          '&middot;', '·'), '&copy;', '©'), '&eacute;', 'é') AS t
      FROM posts) p

-- name: texts
SELECT blog_id, post_id, title, published,
       trim(regexp_replace(replace(
         array_to_string(list_transform(range(1, len(parts) + 1),
                         lambda i: parts[i] || coalesce(chr(CAST(codes[i] AS INTEGER)), '')), ''),
         '&amp;', '&'), '\s+', ' ', 'g')) AS text
FROM stripped

-- name: stats
SELECT blog_id, post_id, substring(title, 1, 3) AS num, CAST(published AS TIMESTAMPTZ) AS date,
       CAST(len(regexp_extract_all(text, '[\p{L}\p{N}_]+|[^\s\p{L}\p{N}_]', 0)) AS INTEGER) AS wc
FROM texts

-- name: stop
SELECT DISTINCT unnest(string_split(replace(replace(content, chr(10), ''), chr(13), ''), ',')) AS word
FROM stopword_lists WHERE list_name IN ('english_base', 'blog_custom')

-- name: all_words
SELECT blog_id, post_id, pos, word, lower(word) IN (SELECT lower(word) FROM stop) AS is_stop
FROM (SELECT blog_id, post_id, unnest(w) AS word, generate_subscripts(w, 1) AS pos
      FROM (SELECT blog_id, post_id,
                   list_filter(list_transform(regexp_extract_all(text, '[\p{L}\p{N}_][\p{L}\p{N}_'']*', 0),
                                              lambda x: regexp_replace(x, '''[sS]$', '')),
                               lambda x: NOT regexp_full_match(x, '\p{N}+')) AS w
            FROM texts) a) b

-- name: kept
SELECT blog_id, post_id, CAST(row_number() OVER (PARTITION BY post_id ORDER BY pos) - 1 AS INTEGER) AS position, word
FROM all_words WHERE NOT is_stop

-- name: tf
SELECT blog_id, word AS term, count(*) AS count FROM kept GROUP BY blog_id, word

-- name: tf_groups
SELECT l.blog_id, l.term, l.count,
       CASE WHEN g.lc IS NOT NULL THEN g.lc ELSE l.lc END AS grp,
       CASE WHEN g.lc IS NOT NULL THEN substring(l.term, 1, length(l.term) - 1) ELSE l.term END AS spelling
FROM (SELECT *, lower(term) AS lc FROM tf) l
LEFT JOIN (SELECT DISTINCT blog_id, lower(term) AS lc FROM tf) g
  ON l.blog_id = g.blog_id AND suffix(l.lc, 's') AND NOT suffix(l.lc, 'ss')
 AND g.lc = substring(l.lc, 1, length(l.lc) - 1)

-- name: merged
SELECT blog_id, grp, spelling AS term, CAST(total AS BIGINT) AS count
FROM (SELECT blog_id, grp, spelling, sum(c) OVER (PARTITION BY blog_id, grp) AS total,
             row_number() OVER (PARTITION BY blog_id, grp ORDER BY c DESC, spelling) AS rn
      FROM (SELECT blog_id, grp, spelling, sum(count) AS c FROM tf_groups GROUP BY blog_id, grp, spelling) s) r
WHERE rn = 1
