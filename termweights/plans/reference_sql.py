"""Reference SQL (DuckDB dialect) stating what several runs return, used to test them.

Each constant is a complete query over the corpus tables registered as views under their table
names. Scores are compared with a small tolerance, since the engines' ``log10`` may differ in the
last bit.
"""

_VALID_COUNTS = r"""
parsed AS (
  SELECT regexp_extract(line, '^([^\t@]+)@([^\t]+)\t([0-9]+)$', 1) AS term,
         regexp_extract(line, '^([^\t@]+)@([^\t]+)\t([0-9]+)$', 2) AS doc_name,
         TRY_CAST(regexp_extract(line, '^([^\t@]+)@([^\t]+)\t([0-9]+)$', 3) AS BIGINT) AS n
  FROM count_lines WHERE regexp_full_match(line, '([^\t@]+)@([^\t]+)\t([0-9]+)')
),
valid AS (SELECT doc_name, term, n FROM parsed WHERE n IS NOT NULL),
summed AS (SELECT doc_name, term, CAST(sum(n) AS BIGINT) AS n FROM valid GROUP BY ALL),
lens AS (SELECT s.*, CAST(sum(n) OVER (PARTITION BY doc_name) AS BIGINT) AS doc_len FROM summed s)
"""

_KEPT = _VALID_COUNTS + r""",
kept AS (SELECT * FROM lens WHERE n >= floor(CAST(0.04 AS DOUBLE) * CAST(doc_len AS DOUBLE) / 100.0 + 0.5)),
dfs AS (SELECT term, CAST(count(*) AS BIGINT) AS df FROM kept WHERE n > 0 GROUP BY term),
ndocs AS (SELECT CAST(count(DISTINCT doc_name) AS DOUBLE) AS n_docs FROM valid),
scores AS (
  SELECT k.doc_name, k.term, k.n, k.doc_len, d.df,
         CAST(k.n AS DOUBLE) / CAST(k.doc_len AS DOUBLE) AS tf,
         log10((SELECT n_docs FROM ndocs) / CAST(greatest(d.df, 1) AS DOUBLE)) AS idf
  FROM kept k JOIN dfs d USING (term)
)
"""

READ_STAGE_COUNTS_SQL = "WITH" + _VALID_COUNTS + "SELECT doc_name, term, n FROM valid"

DOCUMENT_LENGTHS_SQL = "WITH" + _VALID_COUNTS + "SELECT doc_name, term, n, doc_len FROM lens"

DOCUMENT_CUT_SQL = "WITH" + _KEPT + "SELECT doc_name, term, n, doc_len FROM kept"

STRICT_CUT_SQL = "WITH" + _VALID_COUNTS + r"""
SELECT doc_name, term, n, doc_len FROM lens
WHERE n >= floor(CAST(1.0 AS DOUBLE) * CAST(doc_len AS DOUBLE) / 100.0 + 0.5)"""

DOCUMENT_FREQUENCY_SQL = "WITH" + _KEPT + "SELECT term, df FROM dfs"

IDF_GIVEN_SIZE_SQL = "WITH" + _KEPT + r"""
SELECT term, df, log10(100.0 / CAST(greatest(df, 1) AS DOUBLE)) AS idf FROM dfs"""

CORPUS_TFIDF_SQL = "WITH" + _KEPT + r"""
SELECT doc_name, term, df, tf AS tf, tf * idf AS tfidf FROM scores"""

TFIDF_GIVEN_SIZE_SQL = "WITH" + _KEPT + r"""
SELECT doc_name, term, tf AS tf,
       tf * log10(100.0 / CAST(greatest(df, 1) AS DOUBLE)) AS tfidf FROM scores"""

VOCABULARY_SQL = "WITH" + _KEPT + "SELECT DISTINCT term FROM kept"

TOP_TERMS_SQL = "WITH" + _KEPT + r""",
ranked AS (SELECT doc_name, term, tf * idf AS tfidf,
                  row_number() OVER (PARTITION BY doc_name ORDER BY tf * idf DESC, term) AS rk
           FROM scores)
SELECT doc_name, CAST(rk AS INTEGER) AS rank, term, tfidf FROM ranked WHERE rk <= 10"""

TERM_STATISTICS_SQL = "WITH" + _KEPT + r"""
SELECT term, any_value(df) AS df, CAST(sum(n) AS BIGINT) AS total_n, avg(tf) AS mean_tf,
       max(tf * idf) AS max_tfidf
FROM scores GROUP BY term"""

ASSOCIATED_TERMS_SQL = "WITH" + _KEPT + r""",
held AS (SELECT doc_name, term FROM kept WHERE n > 0),
size AS (SELECT CAST(count(DISTINCT doc_name) AS DOUBLE) AS n FROM held),
pairs AS (
  SELECT x.term, y.term AS associated, count(*) AS both_docs
  FROM held x JOIN held y ON x.doc_name = y.doc_name AND x.term <> y.term GROUP BY ALL HAVING count(*) >= 3
),
cells AS (
  SELECT p.*, n, a.df AS a, b.df AS b,
         [both_docs, a.df - both_docs, b.df - both_docs, n - a.df - b.df + both_docs] AS seen,
         [a.df * b.df / n, a.df * (n - b.df) / n, (n - a.df) * b.df / n, (n - a.df) * (n - b.df) / n] AS chance
  FROM pairs p JOIN dfs a ON p.term = a.term JOIN dfs b ON p.associated = b.term, size
),
strengths AS (
  SELECT term, associated, both_docs,
         round(2 * list_sum([CASE WHEN seen[i] > 0 THEN seen[i] * ln(seen[i] / chance[i]) ELSE 0 END FOR i IN [1, 2, 3, 4]]), 6) AS strength
  FROM cells WHERE both_docs * n > a * b
)
SELECT term, CAST(row_number() OVER (PARTITION BY term ORDER BY strength DESC, associated) AS INTEGER) AS rank,
       associated, both_docs AS both, strength
FROM strengths QUALIFY rank <= 10"""

READ_STAGE_SCORES_SQL = r"""
WITH p AS (
  SELECT regexp_extract(line, '^([^\t@]+)@([^\t]+)\t *([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?) *; *([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?) *$',
                        ['term', 'doc_name', 'a', 'b']) AS g
  FROM score_lines
  WHERE regexp_full_match(line, '([^\t@]+)@([^\t]+)\t *([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?) *; *([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?) *')
)
SELECT g.doc_name AS doc_name, g.term AS term, CAST(g.a AS DOUBLE) AS tfidf, CAST(g.b AS DOUBLE) AS tf FROM p"""

_TOKENS = r"""
toks AS (
  SELECT doc_id, CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS position, unnest(arr) AS token
  FROM (SELECT doc_id, regexp_extract_all(text, '\p{L}{1,255}') AS arr FROM documents WHERE text IS NOT NULL)
)
"""

TOKENS_SQL = "WITH" + _TOKENS + "SELECT doc_id, position, token FROM toks"

STOPWORD_REMOVAL_SQL = "WITH" + _TOKENS + r"""
SELECT doc_id, position, token FROM toks
WHERE lower(token) NOT IN (SELECT lower(word) FROM stop_words WHERE word <> '')"""

ASCII_TOKENS_SQL = "WITH" + _TOKENS + r"SELECT doc_id, position, token FROM toks WHERE NOT regexp_matches(token, '[^ -z]')"

LONG_TOKENS_SQL = "WITH" + _TOKENS + r"""
SELECT doc_id, position, token FROM toks WHERE NOT regexp_matches(token, '[^ -z]') AND length(token) >= 4"""

ASSEMBLED_TEXT_SQL = "WITH" + _TOKENS + r"""
SELECT doc_id, string_agg(token, ' ' ORDER BY position) AS text FROM toks
WHERE NOT regexp_matches(token, '[^ -z]') AND length(token) >= 4 GROUP BY doc_id"""

WHITESPACE_TERMS_SQL = r"""
SELECT doc_id, CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS position, unnest(arr) AS term
FROM (SELECT doc_id, regexp_extract_all(text, '[^ \t\n\r\f]+') AS arr FROM documents WHERE text IS NOT NULL)"""

STOP_LIST_SQL = "SELECT DISTINCT lower(word) AS word FROM stop_words WHERE word <> ''"

TEXT_TABLE_SCORES_SQL = "WITH" + _TOKENS + r""",
terms AS (SELECT doc_id, lower(token) AS term FROM toks WHERE NOT regexp_matches(token, '[^ -z]') AND length(token) >= 4),
c AS (SELECT doc_id, term, count(*) AS n FROM terms GROUP BY ALL),
l AS (SELECT *, sum(n) OVER (PARTITION BY doc_id) AS doc_len FROM c),
d AS (SELECT term, count(*) AS df FROM c GROUP BY term)
SELECT doc_id, term, CAST(n AS DOUBLE) / doc_len AS tf,
       CAST(n AS DOUBLE) / doc_len * log10((SELECT CAST(count(*) AS DOUBLE) FROM documents) / CAST(df AS DOUBLE)) AS tfidf
FROM l JOIN d USING (term)"""

_ITEMS = r"""
docs AS (SELECT doc_id, regexp_extract_all(tagged, '\S+') AS items FROM tagged_texts WHERE tagged IS NOT NULL),
good AS (SELECT * FROM docs WHERE len(list_filter(items, lambda x: NOT regexp_full_match(x, '[^_]+_[^_]+'))) = 0),
items AS (
  SELECT doc_id, position, split_part(item, '_', 1) AS token, split_part(item, '_', 2) AS tag
  FROM (SELECT doc_id, CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS position, unnest(items) AS item FROM good)
)
"""

TAGGED_ITEMS_SQL = "WITH" + _ITEMS + "SELECT doc_id, position, token, tag FROM items"

_KEPT_ITEMS = _ITEMS + r""",
kept_items AS (
  SELECT * FROM items WHERE tag NOT IN ('DT','CD','CC','EX','IN','MD','PDT','PRP','PRP$','RB','RBR','RBS','RP','POS',
    'SYM','TO','UH','WP','WP$','WRB','WDT','FW','#','$','(',')',',','.',':','LRB','RRB','LCB','RCB','LSB','RSB',
    '-LRB-','-RRB-','B-','"','''''','``',' ')
),
coarse AS (
  SELECT *, CASE WHEN tag IN ('NN','NNS','NNP','NNPS') THEN 'n'
                 WHEN tag IN ('VB','VBD','VBG','VBN','VBP','VBZ') THEN 'v'
                 WHEN tag IN ('JJ','JJR','JJS') THEN 'a' ELSE 'n' END AS pos
  FROM kept_items
)
"""

KEPT_ITEMS_SQL = "WITH" + _KEPT_ITEMS + "SELECT doc_id, position, token, tag FROM kept_items"

COARSE_ITEMS_SQL = "WITH" + _KEPT_ITEMS + "SELECT doc_id, position, token, tag, pos FROM coarse"

TAG_MODEL_SQL = "WITH" + _ITEMS + r""",
per AS (SELECT lower(token) AS word, tag, count(*) AS cnt FROM items GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY word ORDER BY cnt DESC, tag) AS rk,
                  sum(cnt) OVER (PARTITION BY word) AS total FROM per)
SELECT word, tag, CAST(cnt AS BIGINT) AS count, CAST(total AS BIGINT) AS total FROM ranked WHERE rk = 1"""

TAG_ACCURACY_SQL = "WITH" + _ITEMS + r""",
best AS (SELECT word, tag FROM (SELECT word, tag, row_number() OVER (PARTITION BY word ORDER BY freq DESC, tag) AS rk FROM word_tags) WHERE rk = 1),
pred AS (
  SELECT i.tag AS gold, coalesce(e.tag, l.tag, 'NN') AS predicted
  FROM items i LEFT JOIN best e ON e.word = i.token LEFT JOIN best l ON l.word = lower(i.token)
)
SELECT gold AS tag, count(*) AS items, CAST(sum(CASE WHEN predicted = gold THEN 1 ELSE 0 END) AS BIGINT) AS correct,
       sum(CASE WHEN predicted = gold THEN 1 ELSE 0 END) / count(*) AS accuracy
FROM pred GROUP BY gold"""

FIRST_SENSE_SYNONYMS_SQL = r"""
WITH keys AS (SELECT DISTINCT lemma, pos FROM lexicon_senses),
first AS (SELECT lemma, pos, synset_id FROM lexicon_senses WHERE sense_no = 1),
j AS (SELECT k.lemma, k.pos, s.words FROM keys k LEFT JOIN first f USING (lemma, pos) LEFT JOIN lexicon_synsets s USING (synset_id))
SELECT lemma, pos,
       list_filter(list_transform(coalesce(words[1:3], []), lambda x: lower(regexp_replace(x, '\([a-z]+\)$', ''))),
                   lambda x: x <> lemma AND length(x) >= 4) AS synonyms
FROM j"""

# ---- tagged text: lemmas, synonyms, counts, scores --------------------------------------------

_RULES = r"""
rules(pos, prio, x, y) AS (VALUES
  ('n', 0, 's', ''), ('n', 1, 'ses', 's'), ('n', 2, 'xes', 'x'), ('n', 3, 'zes', 'z'), ('n', 4, 'ches', 'ch'),
  ('n', 5, 'shes', 'sh'), ('n', 6, 'men', 'man'), ('n', 7, 'ies', 'y'),
  ('v', 0, 's', ''), ('v', 1, 'ies', 'y'), ('v', 2, 'es', 'e'), ('v', 3, 'es', ''), ('v', 4, 'ed', 'e'),
  ('v', 5, 'ed', ''), ('v', 6, 'ing', 'e'), ('v', 7, 'ing', ''),
  ('a', 0, 'er', ''), ('a', 1, 'est', ''), ('a', 2, 'er', 'e'), ('a', 3, 'est', 'e'))
"""

_LEMMAS = _KEPT_ITEMS + "," + _RULES + r""",
pairs AS (SELECT DISTINCT token, pos FROM coarse),
w AS (
  SELECT token, pos, lower(token) AS w,
         CASE WHEN pos = 'n' AND suffix(lower(token), 'ful') THEN left(lower(token), length(lower(token)) - 3) ELSE lower(token) END AS stem,
         (pos = 'n' AND suffix(lower(token), 'ful')) AS ful,
         (pos = 'n' AND NOT suffix(lower(token), 'ful') AND (suffix(lower(token), 'ss') OR length(lower(token)) <= 2)) AS skip
  FROM pairs
),
lem AS (SELECT DISTINCT lemma, pos FROM lexicon_senses),
cand AS (
  SELECT w.token, w.pos, r.prio, left(w.stem, length(w.stem) - length(r.x)) || r.y AS base
  FROM w JOIN rules r ON r.pos = w.pos AND suffix(w.stem, r.x) AND NOT w.skip
),
hit AS (SELECT c.token, c.pos, arg_min(c.base, c.prio) AS base FROM cand c JOIN lem l ON l.lemma = c.base AND l.pos = c.pos GROUP BY ALL),
irr AS (SELECT form, pos, arg_min(base, rank) AS base FROM irregular_forms GROUP BY ALL),
lemmas AS (
  SELECT w.token, w.pos,
         coalesce(i.base, CASE WHEN h.base IS NOT NULL THEN h.base || CASE WHEN w.ful THEN 'ful' ELSE '' END END, w.w) AS term
  FROM w LEFT JOIN hit h ON h.token = w.token AND h.pos = w.pos LEFT JOIN irr i ON i.form = w.w AND i.pos = w.pos
),
keys AS (SELECT DISTINCT lemma, pos FROM lexicon_senses),
first AS (SELECT lemma, pos, synset_id FROM lexicon_senses WHERE sense_no = 1),
syn AS (
  SELECT k.lemma, k.pos,
         list_filter(list_transform(coalesce(s.words[1:3], []), lambda x: lower(regexp_replace(x, '\([a-z]+\)$', ''))),
                     lambda x: x <> k.lemma AND length(x) >= 4) AS synonyms
  FROM keys k LEFT JOIN first f USING (lemma, pos) LEFT JOIN lexicon_synsets s USING (synset_id)
),
occ AS (
  SELECT c.doc_id, c.position, l.term, [l.term] || coalesce(s.synonyms, []) AS seq
  FROM coarse c JOIN lemmas l ON l.token = c.token AND l.pos = c.pos
  LEFT JOIN syn s ON s.lemma = l.term AND s.pos = c.pos
),
expanded AS (
  SELECT doc_id, position, CAST(generate_subscripts(seq, 1) - 1 AS INTEGER) AS syn_rank, unnest(seq) AS term FROM occ
),
tcounts AS (SELECT doc_id, term, CAST(count(*) AS BIGINT) AS n FROM expanded GROUP BY ALL),
tlens AS (SELECT *, CAST(sum(n) OVER (PARTITION BY doc_id) AS BIGINT) AS doc_len FROM tcounts),
tkept AS (SELECT * FROM tlens WHERE n >= floor(CAST(0.04 AS DOUBLE) * CAST(doc_len AS DOUBLE) / 100.0 + 0.5)),
tdf AS (SELECT term, CAST(count(*) AS BIGINT) AS df FROM tkept GROUP BY term)
"""

LEMMAS_SQL = "WITH" + _LEMMAS + "SELECT token, pos, term FROM lemmas"

EXPANDED_OCCURRENCES_SQL = "WITH" + _LEMMAS + "SELECT doc_id, position, syn_rank, term FROM expanded"

TAGGED_TERM_COUNTS_SQL = "WITH" + _LEMMAS + "SELECT doc_id, term, n FROM tcounts"

TAGGED_SCORES_SQL = "WITH" + _LEMMAS + r"""
SELECT k.doc_id, k.term, k.n, k.doc_len, d.df, CAST(k.n AS DOUBLE) / k.doc_len AS tf,
       CAST(k.n AS DOUBLE) / k.doc_len * log10((SELECT CAST(count(*) AS DOUBLE) FROM tagged_texts) / CAST(d.df AS DOUBLE)) AS tfidf
FROM tkept k JOIN tdf d USING (term)"""

# ---- lexicon enrichment of the vocabulary of the counts folder ----------------------------------

_MATCHED = _KEPT + r""",
vocab AS (SELECT DISTINCT term FROM kept),
idx AS (SELECT lemma, list_sort(list_distinct(list(pos))) AS poses FROM lexicon_senses GROUP BY lemma),
spell AS (
  SELECT term,
         unnest([lower(term), replace(lower(term), '_', '-'), replace(lower(term), '-', '_'),
                 replace(replace(lower(term), '_', ''), '-', ''), replace(lower(term), '.', '')]) AS s,
         unnest([1, 2, 3, 4, 5]) AS i
  FROM vocab
),
hits AS (SELECT sp.term, arg_min(sp.s, sp.i) AS lemma FROM spell sp JOIN idx ON idx.lemma = sp.s GROUP BY sp.term),
matched AS (
  SELECT v.term, h.lemma, h.lemma IS NOT NULL AS known, coalesce(idx.poses, []::VARCHAR[]) AS poses
  FROM vocab v LEFT JOIN hits h USING (term) LEFT JOIN idx ON idx.lemma = h.lemma
),
senses AS (
  SELECT m.term, m.lemma, s.pos, s.sense_no, s.synset_id, y.category, y.words, y.gloss, y.pos AS synset_pos,
         coalesce(list_position(list_transform(y.words, lambda x: lower(regexp_replace(x, '\([a-z]+\)$', ''))), m.lemma), 0) AS word_no
  FROM matched m JOIN lexicon_senses s ON s.lemma = m.lemma LEFT JOIN lexicon_synsets y ON y.synset_id = s.synset_id
  WHERE m.known
),
rels AS (
  SELECT DISTINCT r.* FROM lexicon_relations r WHERE r.dst IN (SELECT synset_id FROM lexicon_synsets)
)
"""

MATCHED_TERMS_SQL = "WITH" + _MATCHED + "SELECT term, lemma, known, poses FROM matched"

TERM_SENSES_SQL = "WITH" + _MATCHED + "SELECT term, pos, sense_no, synset_id, category, words, gloss FROM senses"

HYPERNYM_HOP_SQL = "WITH" + _MATCHED + r"""
SELECT DISTINCT s.term, s.synset_id, r.rel, r.dst AS target
FROM senses s JOIN rels r ON r.src = s.synset_id
WHERE r.rel IN ('hypernym', 'instance_hypernym') AND (r.src_word = 0 OR r.src_word = s.word_no)"""

ONE_HOP_SQL = "WITH" + _MATCHED + r"""
SELECT DISTINCT s.term, s.synset_id, r.rel, r.dst AS target,
       CASE WHEN r.dst_word = 0 THEN NULL
            ELSE list_transform(t.words, lambda x: lower(regexp_replace(x, '\([a-z]+\)$', '')))[r.dst_word] END AS target_word
FROM senses s JOIN rels r ON r.src = s.synset_id JOIN lexicon_synsets t ON t.synset_id = r.dst
WHERE r.src_word = 0 OR r.src_word = s.word_no OR r.rel IN ('domain_topic', 'domain_member_topic')"""

COORDINATE_TERMS_SQL = "WITH" + _MATCHED + r"""
SELECT DISTINCT s.term, s.synset_id, p.dst AS parent, c.src AS coordinate
FROM senses s JOIN rels p ON p.src = s.synset_id AND p.rel = 'hypernym' AND (p.src_word = 0 OR p.src_word = s.word_no)
JOIN rels c ON c.dst = p.dst AND c.rel = 'hypernym' AND c.src_word = 0
WHERE c.src IN (SELECT synset_id FROM lexicon_synsets)"""

ANTONYMS_SQL = "WITH" + _MATCHED + r"""
SELECT DISTINCT s.term, s.synset_id, r.dst AS antonym, 'direct' AS via
FROM senses s JOIN rels r ON r.src = s.synset_id AND r.rel = 'antonym' AND (r.src_word = 0 OR r.src_word = s.word_no)
WHERE s.pos = 'a' AND s.synset_pos = 'a'
UNION
SELECT DISTINCT s.term, s.synset_id, a.dst AS antonym, 'head' AS via
FROM senses s JOIN rels h ON h.src = s.synset_id AND h.rel = 'similar'
JOIN rels a ON a.src = h.dst AND a.rel = 'antonym'
WHERE s.pos = 'a' AND s.synset_pos = 's'"""

POLYSEMY_SQL = "WITH" + _MATCHED + r""",
cnt AS (SELECT lemma, pos, count(*) AS c FROM lexicon_senses GROUP BY ALL),
rows AS (SELECT m.term, m.lemma, p.pos FROM matched m, (VALUES ('n'), ('v'), ('a'), ('r')) p(pos)),
j AS (SELECT r.term, r.pos, CAST(coalesce(c.c, 0) AS BIGINT) AS senses FROM rows r LEFT JOIN cnt c ON c.lemma = r.lemma AND c.pos = r.pos)
SELECT term, pos, senses,
       CASE WHEN senses = 0 THEN '0' WHEN senses = 1 THEN '1' WHEN senses = 2 THEN '2' WHEN senses <= 4 THEN '3-4'
            WHEN senses <= 8 THEN '5-8' WHEN senses <= 16 THEN '9-16' WHEN senses <= 32 THEN '17-32' ELSE 'over 32' END AS band
FROM j"""

COMPOUNDS_SQL = "WITH" + _KEPT + r""",
terms AS (SELECT DISTINCT lower(term) AS term FROM kept),
lemmas AS (SELECT DISTINCT lemma FROM lexicon_senses)
SELECT DISTINCT t.term, l.lemma FROM terms t JOIN lemmas l
ON starts_with(l.lemma, t.term) OR suffix(l.lemma, t.term)
   OR regexp_matches(l.lemma, '[-_]' || regexp_escape(t.term) || '[-_]')"""

UNKNOWN_TERMS_SQL = "WITH" + _MATCHED + "SELECT m.term, d.df FROM matched m JOIN dfs d USING (term) WHERE NOT m.known"

CATEGORY_PROFILES_SQL = "WITH" + _KEPT + r""",
firsts AS (
  SELECT s.lemma, arg_min(y.category, CASE s.pos WHEN 'n' THEN 0 WHEN 'v' THEN 1 WHEN 'a' THEN 2 ELSE 3 END) AS category
  FROM lexicon_senses s JOIN lexicon_synsets y USING (synset_id)
  WHERE s.sense_no = 1 AND s.pos IN ('n', 'v', 'a', 'r') GROUP BY s.lemma
)
SELECT sc.doc_name, f.category, sum(sc.tf * sc.idf) AS weight, CAST(count(*) AS BIGINT) AS terms
FROM scores sc JOIN firsts f ON f.lemma = sc.term GROUP BY ALL"""

CLOSURE_SQL = "WITH RECURSIVE" + _MATCHED + r""",
hyper AS (SELECT * FROM rels WHERE rel IN ('hypernym', 'instance_hypernym')),
first_hop AS (
  SELECT DISTINCT s.term, r.dst AS node FROM senses s JOIN hyper r ON r.src = s.synset_id
  WHERE r.src_word = 0 OR r.src_word = s.word_no
),
walk(term, node, depth) AS (
  SELECT term, node, 1 FROM first_hop
  UNION
  SELECT w.term, r.dst, w.depth + 1 FROM walk w JOIN hyper r ON r.src = w.node AND r.src_word = 0 WHERE w.depth < 20
)
SELECT term, node AS ancestor, CAST(min(depth) AS INTEGER) AS depth FROM walk GROUP BY ALL"""

WHOLES_SQL = "WITH RECURSIVE" + _MATCHED + r""",
hol AS (SELECT src, dst, replace(rel, '_holonym', '') AS kind FROM rels WHERE rel IN ('part_holonym', 'member_holonym', 'substance_holonym')),
starts AS (SELECT DISTINCT term, synset_id AS node FROM senses WHERE synset_pos = 'n'),
walk(term, kind, node, depth) AS (
  SELECT s.term, h.kind, h.dst, 1 FROM starts s JOIN hol h ON h.src = s.node
  UNION
  SELECT w.term, w.kind, h.dst, w.depth + 1 FROM walk w JOIN hol h ON h.src = w.node AND h.kind = w.kind WHERE w.depth < 20
)
SELECT term, kind, node AS whole, CAST(min(depth) AS INTEGER) AS depth FROM walk GROUP BY ALL"""

# ---- similarity over the scores of the counts folder --------------------------------------------

_VECTORS = _KEPT + r""",
vec AS (SELECT doc_name, term, tf * idf AS x FROM scores WHERE tf * idf <> 0),
norms AS (SELECT doc_name, sqrt(sum(x * x)) AS nrm FROM vec GROUP BY doc_name HAVING sqrt(sum(x * x)) > 0),
dots AS (
  SELECT a.doc_name AS doc_a, b.doc_name AS doc_b, sum(a.x * b.x) AS dot
  FROM vec a JOIN vec b ON a.term = b.term AND a.doc_name <> b.doc_name GROUP BY ALL
),
cos AS (
  SELECT d.doc_a, d.doc_b, d.dot / (na.nrm * nb.nrm) AS cosine
  FROM dots d JOIN norms na ON na.doc_name = d.doc_a JOIN norms nb ON nb.doc_name = d.doc_b
)
"""

COSINE_PAIRS_SQL = "WITH" + _VECTORS + "SELECT doc_a, doc_b, cosine FROM cos WHERE doc_a < doc_b AND cosine >= 0.5"

NEIGHBOURS_SQL = "WITH" + _VECTORS + r""",
allpairs AS (
  SELECT a.doc_name AS doc_a, b.doc_name AS doc_b, coalesce(c.cosine, 0.0) AS cosine
  FROM norms a JOIN norms b ON a.doc_name <> b.doc_name
  LEFT JOIN cos c ON c.doc_a = a.doc_name AND c.doc_b = b.doc_name
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY doc_a ORDER BY cosine DESC, doc_b) AS rk FROM allpairs)
SELECT doc_a AS doc_name, CAST(rk AS INTEGER) AS rank, doc_b AS neighbor, cosine FROM ranked WHERE rk <= 5"""

DOCUMENT_FREQUENCY_ESTIMATE_SQL = "WITH" + _KEPT + "SELECT term, df AS df_est FROM dfs"

TOP_TERMS_BY_DF_SQL = "WITH" + _KEPT + "SELECT term, df AS df_est FROM dfs ORDER BY df DESC, term LIMIT 100"

CONCEPT_ROLLUP_SQL = "WITH RECURSIVE" + _MATCHED + r""",
hyper AS (SELECT * FROM rels WHERE rel IN ('hypernym', 'instance_hypernym')),
first_hop AS (
  SELECT DISTINCT s.term, r.dst AS node FROM senses s JOIN hyper r ON r.src = s.synset_id
  WHERE r.src_word = 0 OR r.src_word = s.word_no
),
walk(term, node, depth) AS (
  SELECT term, node, 1 FROM first_hop
  UNION
  SELECT w.term, r.dst, w.depth + 1 FROM walk w JOIN hyper r ON r.src = w.node AND r.src_word = 0 WHERE w.depth < 20
),
concepts AS (SELECT term, synset_id AS concept FROM senses UNION SELECT term, node FROM walk)
SELECT k.doc_name, c.concept, CAST(sum(k.n) AS BIGINT) AS n, CAST(count(*) AS BIGINT) AS terms
FROM kept k JOIN concepts c USING (term) GROUP BY ALL"""

INHERITED_PARTS_SQL = "WITH RECURSIVE" + _MATCHED + r""",
hyp AS (SELECT src, dst FROM rels WHERE rel = 'hypernym'),
nstart AS (SELECT DISTINCT term, synset_id AS node FROM senses WHERE synset_pos = 'n'),
anc(term, node) AS (SELECT term, node FROM nstart UNION SELECT a.term, h.dst FROM anc a JOIN hyp h ON h.src = a.node),
mer AS (SELECT src, dst, replace(rel, '_meronym', '') AS kind FROM rels
        WHERE rel IN ('part_meronym', 'member_meronym', 'substance_meronym')),
parts(term, kind, node, depth) AS (
  SELECT a.term, m.kind, m.dst, 1 FROM anc a JOIN mer m ON m.src = a.node
  UNION
  SELECT p.term, p.kind, m.dst, p.depth + 1 FROM parts p JOIN mer m ON m.src = p.node AND m.kind = p.kind WHERE p.depth < 20
)
SELECT DISTINCT term, kind, node AS part FROM parts"""

MALFORMED_COUNT_LINES_SQL = r"""
SELECT line FROM count_lines
WHERE line IS NULL OR NOT regexp_full_match(line, '([^\t@]+)@([^\t]+)\t([0-9]+)')
   OR TRY_CAST(regexp_extract(line, '\t([0-9]+)$', 1) AS BIGINT) IS NULL"""

MALFORMED_SCORE_LINES_SQL = r"""
SELECT line FROM score_lines
WHERE line IS NULL OR NOT regexp_full_match(line, '([^\t@]+)@([^\t]+)\t *([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?) *; *([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?) *')"""
