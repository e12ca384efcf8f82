"""Building blocks of the reference SQL (DuckDB dialect) stated next to each job.

The SQL is an independent statement of what the jobs return, written the
plain way: per-row decoding, ordered list aggregates, and the LCA found as
the deepest prefix depth that every lineage reaches with a single distinct
prefix text. Tables are read as views named after them.
"""

# Byte-reversed hex of an 8-byte key, read as an unsigned 64-bit integer.
_REV_HEX = " || ".join(f"substr(hex(hash_key), {i}, 2)" for i in range(15, 0, -2))

SIGNED = ("CASE WHEN u >= 9223372036854775808 THEN (u::HUGEINT - 18446744073709551616)::BIGINT "
          "ELSE u::BIGINT END")

# Every Unicode White_Space character, for the first-token rule.
_WS = r"\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"

RANK_LIST = "['domain','phylum','class','order','family','genus','species']"

CTE_INDEX = f"""
src AS (SELECT dir_id, string_split(path, '/')[-1] AS source FROM index_dirs WHERE has_current),
keyed AS (SELECT dir_id, dataset_idx, added_at, ('0x' || {_REV_HEX})::UBIGINT AS u
          FROM index_postings WHERE octet_length(hash_key) = 8 AND dataset_idx IS NOT NULL),
valid AS (SELECT s.source, k.dir_id, {SIGNED} AS hash, k.dataset_idx, k.added_at
          FROM keyed k JOIN src s USING (dir_id)),
decoded AS (SELECT DISTINCT source, dir_id, hash, dataset_idx FROM valid),
manifest AS (
  SELECT s.source, m.dir_id, m.dataset_idx,
         CASE WHEN m.name <> '' THEN m.name ELSE m.filename END AS display_name,
         m.ksize, m.scaled, m.added_at
  FROM (SELECT DISTINCT * FROM index_manifest) m JOIN src s USING (dir_id)),
mani AS (
  SELECT *, split_part(token, '.', 1) AS accession FROM (
    SELECT *, nullif(regexp_extract(display_name, '[^{_WS}]+'), '') AS token FROM manifest)),
stamp AS (SELECT source, dir_id, arg_min(ksize, dataset_idx) AS ksize,
                 arg_min(scaled, dataset_idx) AS scaled, count(*) AS datasets
          FROM manifest GROUP BY source, dir_id)"""

_FIELDS = "regexp_extract_all(',' || text, ',(\"(?:[^\"]|\"\")*\"|[^,]*)', 1)"
_UNQUOTE = ("list_transform({f}, lambda x: nullif(CASE WHEN length(x) >= 2 AND x LIKE '\"%\"' "
            "THEN replace(substr(x, 2, length(x) - 2), '\"\"', '\"') ELSE x END, ''))")


def _pos(names: list[str]) -> str:
    return "greatest(" + ", ".join(f"coalesce(list_position(hf, '{n}'), 0)" for n in names) + ")"


def _present(names: list[str]) -> str:
    return " + ".join(f"(CASE WHEN list_position(hf, '{n}') IS NULL THEN 0 ELSE 1 END)" for n in names)


_ALIASES = {"ident": ["ident", "identifier", "accession"], "domain": ["domain", "superkingdom"],
            "phylum": ["phylum"], "class": ["class"], "order": ["order"], "family": ["family"],
            "genus": ["genus"], "species": ["species"]}
_RANKS = ["domain", "phylum", "class", "order", "family", "genus", "species"]

CTE_TAXONOMY = f"""
tlines AS (SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS text FROM taxonomy_lines),
thead AS (
  SELECT file_name, len(hf) AS n_header,
         {", ".join(f"{_pos(a)} AS pos_{c}" for c, a in _ALIASES.items())},
         ({" OR ".join(f"({_present(a)}) > 1" for a in _ALIASES.values() if len(a) > 1)}) AS ambiguous
  FROM (SELECT file_name, list_transform({_FIELDS}, lambda x: coalesce(x, '')) AS hf0,
               {_UNQUOTE.format(f=_FIELDS)} AS hf_raw,
               list_transform(hf_raw, lambda x: coalesce(x, '')) AS hf
        FROM tlines WHERE line_no = 1)),
tfields AS (
  SELECT t.file_name, t.line_no, {_UNQUOTE.format(f=_FIELDS)} AS f, h.*
  FROM tlines t JOIN thead h USING (file_name) WHERE t.line_no > 1),
tpicked AS (
  SELECT file_name, line_no, (ambiguous OR pos_ident = 0) AS bad_header, len(f) <> n_header AS bad_count,
         {", ".join(f'CASE WHEN pos_{c} > 0 THEN f[pos_{c}] END AS "{c}"' for c in _ALIASES)}
  FROM tfields),
tparsed AS (
  SELECT file_name, line_no,
         {", ".join(f'CASE WHEN NOT bad_count THEN "{c}" END AS "{c}"' for c in _ALIASES)},
         CASE WHEN bad_count THEN 'bad_fields'
              WHEN {" AND ".join(f'"{r}" IS NULL' for r in _RANKS)} THEN 'no_rank' ELSE 'ok' END AS status
  FROM tpicked),
tlin AS (
  SELECT file_name, line_no, ident, split_part(ident, '.', 1) AS accession,
         concat_ws(';', {", ".join(f'"{r}"' for r in _RANKS)}) AS lineage,
         ({" + ".join(f'(CASE WHEN "{r}" IS NULL THEN 0 ELSE 1 END)' for r in _RANKS)})::INTEGER AS depth
  FROM tparsed WHERE status = 'ok'),
tmap AS (
  SELECT accession, lineage, file_name, line_no, ident FROM (
    SELECT *, row_number() OVER (PARTITION BY accession ORDER BY file_name DESC, line_no DESC) AS rn
    FROM tlin WHERE accession IS NOT NULL) WHERE rn = 1)"""

CTE_EXPORT = f"""
dim AS (SELECT m.*, t.lineage FROM mani m LEFT JOIN tmap t ON m.accession = t.accession),
ex0 AS (
  SELECT d.source, d.dir_id, d.hash,
         coalesce(list(m.display_name ORDER BY d.dataset_idx) FILTER (WHERE m.display_name IS NOT NULL),
                  []::VARCHAR[]) AS dataset_names,
         coalesce(list(m.lineage ORDER BY d.dataset_idx) FILTER (WHERE m.lineage IS NOT NULL),
                  []::VARCHAR[]) AS taxonomy_list
  FROM decoded d LEFT JOIN dim m ON d.dir_id = m.dir_id AND d.dataset_idx = m.dataset_idx
  GROUP BY d.source, d.dir_id, d.hash),
exl AS (SELECT source, hash, string_split(l, ';') AS parts FROM ex0, unnest(taxonomy_list) AS t(l)),
exp AS (SELECT source, hash, d, array_to_string(parts[1:d], ';') AS prefix
        FROM (SELECT source, hash, parts, unnest(range(1, len(parts) + 1)) AS d FROM exl)),
exd AS (
  SELECT p.source, p.hash, max(p.d) AS depth, arg_max(p.prefix, p.d) AS prefix
  FROM (SELECT source, hash, d, count(*) AS n, count(DISTINCT prefix) AS k, any_value(prefix) AS prefix
        FROM exp GROUP BY source, hash, d) p
  JOIN ex0 e ON e.source = p.source AND e.hash = p.hash
  WHERE p.n = len(e.taxonomy_list) AND p.k = 1 GROUP BY p.source, p.hash),
export AS (
  SELECT e.hash, e.dataset_names, e.taxonomy_list,
         coalesce(x.prefix, '') AS lca_lineage,
         CASE WHEN x.depth BETWEEN 1 AND 7 THEN {RANK_LIST}[x.depth] END AS lca_rank,
         s.ksize, s.scaled, e.source, e.dir_id, coalesce(x.depth, 0)::INTEGER AS depth,
         CASE WHEN len(e.taxonomy_list) = 0 THEN 'unclassified'
              ELSE coalesce(CASE WHEN x.depth BETWEEN 1 AND 7 THEN {RANK_LIST}[x.depth] END, 'no_lca')
         END AS bucket
  FROM ex0 e LEFT JOIN exd x ON e.source = x.source AND e.hash = x.hash
  LEFT JOIN stamp s ON e.dir_id = s.dir_id)"""

EXPORT_COLS = "hash, dataset_names, taxonomy_list, lca_lineage, lca_rank, ksize, scaled, source"

CTE_SUMMARY = """
per_src AS (
  SELECT c.source, s.ksize, s.scaled, c.bucket AS lca_rank, c.n AS "count",
         c.n / sum(c.n) OVER (PARTITION BY c.source) * 100 AS percent
  FROM (SELECT source, bucket, count(*) AS n FROM export GROUP BY source, bucket) c
  LEFT JOIN (SELECT source, ksize, scaled FROM stamp) s USING (source)),
grp AS (SELECT ksize, scaled FROM stamp GROUP BY ksize, scaled HAVING count(DISTINCT source) >= 2),
comb AS (
  SELECT 'combined_k' || ksize || '_sc' || scaled AS source, ksize, scaled, lca_rank, n AS "count",
         n / sum(n) OVER (PARTITION BY ksize, scaled) * 100 AS percent
  FROM (SELECT p.ksize, p.scaled, p.lca_rank, sum(p."count")::BIGINT AS n
        FROM per_src p JOIN grp g ON p.ksize = g.ksize AND p.scaled = g.scaled
        GROUP BY p.ksize, p.scaled, p.lca_rank) WHERE n > 0)"""


def with_ctes(*parts: str) -> str:
    return "WITH " + ",".join(p.strip("\n") for p in parts) + "\n"


__all__ = ["CTE_INDEX", "CTE_TAXONOMY", "CTE_EXPORT", "CTE_SUMMARY", "EXPORT_COLS", "RANK_LIST",
           "SIGNED", "with_ctes"]
