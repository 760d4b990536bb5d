"""Reference SQL (DuckDB dialect) for the queries whose result plain SQL over
the input tables can state; the tables are registered as views under their
own names.  The Spark jobs are checked against these statements in tests.

The statements share common table expressions, kept here as constants:
typed rows, study header flags, allele codes, key routes and harmonised
rows.  Normal-distribution statistics have no SQL counterpart and are
checked against Python's ``math.erfc`` and ``statistics.NormalDist``
instead.
"""

from __future__ import annotations

# Study header flags: standard names after the alias mapping, per study.
STUDY_FLAGS_CTE = """
files AS (
  SELECT study_id, trait, binary_trait, source,
         CAST(n_cases AS DOUBLE) AS n_cases, CAST(n_controls AS DOUBLE) AS n_controls,
         list_transform(header, lambda h: CASE h WHEN 'SNPID' THEN 'SNP' WHEN 'EA' THEN 'A1'
             WHEN 'NEA' THEN 'A2' WHEN 'REF' THEN 'A2' WHEN 'EAF' THEN 'FREQ'
             WHEN 'chr:pos' THEN 'MARKER' ELSE h END) AS hdr
  FROM study_files
),
meta AS (
  SELECT *,
    list_contains(hdr, 'CHR') AND list_contains(hdr, 'ORIGBP') AS has_position,
    list_contains(hdr, 'FREQ') AS has_freq, list_contains(hdr, 'INFO') AS has_info,
    list_contains(hdr, 'N') AS has_n, list_contains(hdr, 'SE') AS has_se,
    list_contains(hdr, 'BETA') AS has_beta, list_contains(hdr, 'OR') AS has_or,
    list_contains(hdr, 'NCAS') AS has_ncas, list_contains(hdr, 'NCON') AS has_ncon
  FROM files
)"""

# Typed statistics rows: P parsed from text, NaN as null.
TYPED_STATS_CTE = r"""
stats AS (
  SELECT study_id, SNP, CHR, ORIGBP, MARKER, A1, A2,
    CASE WHEN isnan(FREQ) THEN NULL ELSE FREQ END AS FREQ,
    CASE WHEN isnan(INFO) THEN NULL ELSE INFO END AS INFO,
    CASE WHEN isnan(N) THEN NULL ELSE N END AS N,
    CASE WHEN isnan(NCAS) THEN NULL ELSE NCAS END AS NCAS,
    CASE WHEN isnan(NCON) THEN NULL ELSE NCON END AS NCON,
    CASE WHEN isnan(BETA) THEN NULL ELSE BETA END AS BETA,
    CASE WHEN isnan("OR") THEN NULL ELSE "OR" END AS "OR",
    CASE WHEN isnan(SE) THEN NULL ELSE SE END AS SE,
    CASE WHEN regexp_full_match(trim(P), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trim(P) AS DOUBLE) END AS P,
    loaded_at
  FROM assoc_stats
)"""

# Upper-cased alleles and the code of the unordered pair.
CODED_CTE = """
coded AS (
  SELECT *,
    CASE WHEN A1 IN ('A','C','G','T') AND A2 IN ('A','C','G','T') THEN
      CASE least(A1, A2) || greatest(A1, A2)
        WHEN 'AT' THEN 'W' WHEN 'CG' THEN 'S' WHEN 'AG' THEN 'R'
        WHEN 'CT' THEN 'Y' WHEN 'GT' THEN 'K' WHEN 'AC' THEN 'M' END
    END AS IUPAC
  FROM (SELECT * REPLACE (upper(A1) AS A1, upper(A2) AS A2) FROM stats)
),
amb AS (
  SELECT c.* FROM coded c JOIN meta m USING (study_id)
  WHERE m.source = 'catalog' AND c.IUPAC IN ('R', 'Y', 'K', 'M')
)"""

# Key detection, chromosome-22 build rates, build and route per study.
ROUTES_CTE = """
keys AS (
  SELECT m.study_id, m.has_position,
    count(a.study_id) AS rows,
    count(a.study_id) FILTER (WHERE a.SNP LIKE '%rs%') AS rs_rows
  FROM meta m LEFT JOIN amb a USING (study_id)
  WHERE m.source = 'catalog'
  GROUP BY m.study_id, m.has_position
),
keys2 AS (SELECT *, rs_rows > 0.9 * rows AS rsid_ok FROM keys),
panel22 AS (
  SELECT 'GRCh36' AS build, BP_GRCh36 AS pos, IUPAC FROM panel_variants WHERE CHR = '22'
  UNION ALL SELECT 'GRCh37', BP_GRCh37, IUPAC FROM panel_variants WHERE CHR = '22'
  UNION ALL SELECT 'GRCh38', BP_GRCh38, IUPAC FROM panel_variants WHERE CHR = '22'
),
builds AS (SELECT * FROM (VALUES ('GRCh36'), ('GRCh37'), ('GRCh38')) t(build)),
rows22 AS (
  SELECT k.study_id, count(a.study_id) AS chr22_rows
  FROM keys2 k LEFT JOIN amb a ON a.study_id = k.study_id AND a.CHR = '22'
  WHERE k.has_position GROUP BY k.study_id
),
hits AS (
  SELECT a.study_id, p.build, count(*) AS matched
  FROM amb a JOIN panel22 p ON a.CHR = '22' AND a.ORIGBP = p.pos AND a.IUPAC = p.IUPAC
  GROUP BY a.study_id, p.build
),
rates AS (
  SELECT r.study_id, b.build, r.chr22_rows, coalesce(h.matched, 0) AS matched,
    CASE WHEN r.chr22_rows > 0 THEN coalesce(h.matched, 0) / r.chr22_rows END AS rate
  FROM rows22 r CROSS JOIN builds b
  LEFT JOIN hits h ON h.study_id = r.study_id AND h.build = b.build
),
chosen AS (
  SELECT study_id, max(build) FILTER (WHERE rate > 0.7) AS build FROM rates GROUP BY study_id
),
routes AS (
  SELECT k.*, c.build,
    CASE WHEN c.build IS NOT NULL THEN 'position' WHEN k.rsid_ok THEN 'rsid' ELSE 'none' END AS route
  FROM keys2 k LEFT JOIN chosen c USING (study_id)
)"""

# Panel matches of both routes, strand resolution and aligned frequency.
HARMONISED_CTE = """
ref AS (
  SELECT * FROM panel_variants
  WHERE CHR IN ('1','2','3','4','5','6','7','8','9','10','11','12','13','14','15','16','17',
                '18','19','20','21','22')
    AND length(A1) = 1 AND length(A2) = 1
),
joined AS (
  SELECT a.study_id, r.SNP, r.CHR, a.ORIGBP AS BP, a.A1, a.A2, a.IUPAC,
         r.A1 AS REF_A1, r.A2 AS REF_A2, r.IUPAC AS REF_IUPAC, r.REF_FRQ AS REF_FREQ,
         a.FREQ, a.INFO, a.N, a.NCAS, a.NCON, a.BETA, a."OR", a.SE, a.P
  FROM amb a JOIN routes o ON o.study_id = a.study_id AND o.route = 'position'
  JOIN ref r ON r.CHR = a.CHR AND a.ORIGBP = CASE o.build WHEN 'GRCh36' THEN r.BP_GRCh36
                                                          WHEN 'GRCh37' THEN r.BP_GRCh37
                                                          ELSE r.BP_GRCh38 END
  UNION ALL
  SELECT a.study_id, r.SNP, r.CHR, r.BP_GRCh37 AS BP, a.A1, a.A2, a.IUPAC,
         r.A1, r.A2, r.IUPAC, r.REF_FRQ,
         a.FREQ, a.INFO, a.N, a.NCAS, a.NCON, a.BETA, a."OR", a.SE, a.P
  FROM amb a JOIN routes o ON o.study_id = a.study_id AND o.route = 'rsid'
  JOIN ref r ON r.SNP = a.SNP
),
resolved AS (
  SELECT * REPLACE (
      CASE WHEN flipped THEN translate(A1, 'ACGT', 'TGCA') ELSE A1 END AS A1,
      CASE WHEN flipped THEN translate(A2, 'ACGT', 'TGCA') ELSE A2 END AS A2)
  FROM (
    SELECT *, IUPAC <> REF_IUPAC AS flipped FROM joined
    WHERE IUPAC = REF_IUPAC OR IUPAC || REF_IUPAC IN ('RY', 'YR', 'KM', 'MK')
  )
),
harmonised AS (
  SELECT study_id, SNP, CHR, BP, A1, A2, FREQ, INFO, N, NCAS, NCON, BETA, "OR", SE, P,
         CASE WHEN A1 <> REF_A1 THEN 1 - REF_FREQ ELSE REF_FREQ END AS REF_FREQ
  FROM resolved
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


_HARMONISE = _with(STUDY_FLAGS_CTE, TYPED_STATS_CTE, CODED_CTE, ROUTES_CTE, HARMONISED_CTE)

READ_SUMSTATS = _with(TYPED_STATS_CTE) + "SELECT * FROM stats"

UPPERCASE_ALLELES = "SELECT study_id, SNP, upper(A1) AS A1, upper(A2) AS A2 FROM assoc_stats"

IUPAC_CODES = _with(STUDY_FLAGS_CTE, TYPED_STATS_CTE, CODED_CTE) + (
    "SELECT study_id, SNP, A1, A2, IUPAC FROM coded"
)

COMPLEMENT_ALLELES = """
SELECT study_id, SNP, A1, A2,
  CASE WHEN A1 IN ('A','C','G','T') THEN translate(A1, 'ACGT', 'TGCA') END AS C1,
  CASE WHEN A2 IN ('A','C','G','T') THEN translate(A2, 'ACGT', 'TGCA') END AS C2
FROM (SELECT study_id, SNP, upper(A1) AS A1, upper(A2) AS A2 FROM assoc_stats)
"""

DROP_AMBIGUOUS = _with(STUDY_FLAGS_CTE, TYPED_STATS_CTE, CODED_CTE) + (
    "SELECT study_id, SNP, CHR, ORIGBP, A1, A2, IUPAC, P FROM coded WHERE IUPAC IN ('R','Y','K','M')"
)

READ_REFERENCE = """
SELECT CHR, SNP, A1, A2, IUPAC, BP_GRCh36, BP_GRCh37, BP_GRCh38, REF_FRQ AS REF_FREQ
FROM panel_variants
WHERE CHR IN ('1','2','3','4','5','6','7','8','9','10','11','12','13','14','15','16','17',
              '18','19','20','21','22')
  AND length(A1) = 1 AND length(A2) = 1
"""

SPLIT_LOCUS = """
SELECT study_id, SNP, MARKER,
  CASE WHEN strpos(MARKER, ':') > 0 THEN split_part(MARKER, ':', 1) END AS CHR,
  CASE WHEN strpos(MARKER, ':') > 0
        AND regexp_full_match(substr(MARKER, strpos(MARKER, ':') + 1), '[+-]?[0-9]+')
       THEN TRY_CAST(substr(MARKER, strpos(MARKER, ':') + 1) AS BIGINT) END AS ORIGBP
FROM assoc_stats WHERE MARKER IS NOT NULL
"""

DETECT_KEYS = _with(STUDY_FLAGS_CTE, TYPED_STATS_CTE, CODED_CTE, ROUTES_CTE) + (
    "SELECT study_id, has_position, rows, rs_rows, rsid_ok FROM keys2"
)

BUILD_MATCH_RATES = _with(STUDY_FLAGS_CTE, TYPED_STATS_CTE, CODED_CTE, ROUTES_CTE) + (
    "SELECT study_id, build, chr22_rows, matched, rate FROM rates"
)

DETECT_BUILD = _with(STUDY_FLAGS_CTE, TYPED_STATS_CTE, CODED_CTE, ROUTES_CTE) + "SELECT * FROM chosen"

HARMONISE_VARIANTS = _HARMONISE + "SELECT * FROM harmonised"

RESOLVE_STRAND = _HARMONISE + (
    "SELECT study_id, SNP, CHR, BP, A1, A2, REF_A1, REF_FREQ, flipped FROM resolved"
)

HARMONISE_STUDY_REPORT = _HARMONISE + """
, counts AS (SELECT study_id, count(*) AS matched_rows FROM harmonised GROUP BY study_id),
wide AS (
  SELECT study_id,
    max(rate) FILTER (WHERE build = 'GRCh36') AS rate_GRCh36,
    max(rate) FILTER (WHERE build = 'GRCh37') AS rate_GRCh37,
    max(rate) FILTER (WHERE build = 'GRCh38') AS rate_GRCh38
  FROM rates GROUP BY study_id
)
SELECT o.study_id, o.has_position, o.rsid_ok, w.rate_GRCh36, w.rate_GRCh37, w.rate_GRCh38,
  o.build, o.route, coalesce(c.matched_rows, 0) AS matched_rows,
  CASE WHEN coalesce(c.matched_rows, 0) > 0 THEN NULL
       WHEN NOT o.has_position AND NOT o.rsid_ok THEN 'no keys'
       WHEN o.build IS NULL AND NOT o.rsid_ok THEN 'no build'
       ELSE 'no match' END AS failure
FROM routes o LEFT JOIN wide w USING (study_id) LEFT JOIN counts c USING (study_id)
"""

FILTER_INFO = _HARMONISE + """
SELECT h.study_id, h.SNP, h.A1, h.A2, h.INFO FROM harmonised h JOIN meta m USING (study_id)
WHERE NOT m.has_info OR h.INFO >= 0.6
"""

FILTER_MAF = _HARMONISE + """
SELECT h.study_id, h.SNP, h.A1, h.A2, h.FREQ FROM harmonised h JOIN meta m USING (study_id)
WHERE NOT m.has_freq OR (h.FREQ >= 0.01 AND h.FREQ <= 0.99)
"""

FILTER_REF_MAF = _HARMONISE + """
SELECT study_id, SNP, A1, A2, REF_FREQ FROM harmonised WHERE REF_FREQ >= 0.01 AND REF_FREQ <= 0.99
"""

FILTER_FREQ_DIFF = _HARMONISE + """
SELECT h.study_id, h.SNP, h.FREQ, h.REF_FREQ FROM harmonised h JOIN meta m USING (study_id)
WHERE NOT m.has_freq OR abs(h.FREQ - h.REF_FREQ) < 0.2
"""

DISCORDANT_FREQS = _HARMONISE + """
SELECT h.study_id, h.SNP, h.FREQ, h.REF_FREQ, abs(h.FREQ - h.REF_FREQ) AS diff
FROM harmonised h JOIN meta m USING (study_id)
WHERE m.has_freq AND abs(h.FREQ - h.REF_FREQ) > 0.2
"""

FILTER_P = _HARMONISE + "SELECT study_id, SNP, P FROM harmonised WHERE P > 0 AND P <= 1"

DROP_DUPLICATE_IDS = _HARMONISE + """
SELECT study_id, SNP, A1, A2 FROM harmonised
QUALIFY count(*) OVER (PARTITION BY study_id, SNP) = 1
"""

FILTER_N = _HARMONISE + """
, nstats AS (
  SELECT h.study_id, median(h.N) AS m, stddev_samp(h.N) AS s
  FROM harmonised h JOIN meta x USING (study_id)
  WHERE x.has_n AND h.N IS NOT NULL
  GROUP BY h.study_id HAVING count(DISTINCT h.N) >= 2
)
SELECT h.study_id, h.SNP, h.N FROM harmonised h LEFT JOIN nstats n USING (study_id)
WHERE n.study_id IS NULL OR (h.N > n.m - 3 * n.s AND h.N < n.m + 3 * n.s)
"""

VARIANT_STUDY_COVERAGE = _HARMONISE + """
, dedup AS (
  SELECT study_id, SNP FROM harmonised QUALIFY count(*) OVER (PARTITION BY study_id, SNP) = 1
)
SELECT d.SNP, count(DISTINCT d.study_id) AS studies,
  count(DISTINCT CASE WHEN m.binary_trait THEN d.study_id END) AS binary_studies,
  count(DISTINCT m.trait) AS traits
FROM dedup d JOIN meta m USING (study_id) GROUP BY d.SNP
"""

STRAND_LOG = _HARMONISE + """
, per AS (
  SELECT study_id, count(*) AS joined,
    count(*) FILTER (WHERE IUPAC = REF_IUPAC) AS same_code,
    count(*) FILTER (WHERE IUPAC || REF_IUPAC IN ('RY', 'YR', 'KM', 'MK')) AS complemented
  FROM joined GROUP BY study_id
),
swapped AS (
  SELECT study_id, count(*) FILTER (WHERE A1 <> REF_A1) AS swapped FROM resolved GROUP BY study_id
)
SELECT p.study_id, p.joined, p.same_code, p.complemented,
  p.joined - p.same_code - p.complemented AS dropped, coalesce(s.swapped, 0) AS swapped
FROM per p LEFT JOIN swapped s USING (study_id)
"""

STANDARDISE_COLUMNS = """
WITH pos AS (
  SELECT study_id, CAST(generate_subscripts(header, 1) AS INTEGER) AS position, unnest(header) AS raw_name
  FROM study_files
),
named AS (
  SELECT *, CASE raw_name WHEN 'SNPID' THEN 'SNP' WHEN 'EA' THEN 'A1' WHEN 'NEA' THEN 'A2'
      WHEN 'REF' THEN 'A2' WHEN 'EAF' THEN 'FREQ' WHEN 'chr:pos' THEN 'MARKER' ELSE raw_name END AS std_name
  FROM pos
)
SELECT study_id, position, raw_name, std_name,
  count(*) OVER (PARTITION BY study_id, std_name) > 1 AS duplicate
FROM named
"""

CHECK_DATA_FILES = _with(STUDY_FLAGS_CTE) + """
SELECT study_id, trait, hdr AS standard_columns, has_position,
  list_contains(hdr, 'MARKER') AS has_locus,
  list_contains(hdr, 'A1') AND list_contains(hdr, 'A2') AND list_contains(hdr, 'P')
    AND (has_position OR list_contains(hdr, 'MARKER') OR list_contains(hdr, 'SNP')) AS required_ok,
  CASE WHEN has_or THEN 'OR' WHEN has_beta THEN 'BETA' END AS effect,
  has_se, has_freq, has_info, has_n, has_ncas AND has_ncon AS case_control
FROM meta
"""

ADD_MAF = _with(STUDY_FLAGS_CTE, TYPED_STATS_CTE) + """
SELECT s.study_id, s.SNP, s.FREQ, least(s.FREQ, 1 - s.FREQ) AS MAF
FROM stats s JOIN meta m USING (study_id) WHERE m.has_freq
"""

ADD_EFFECTIVE_N = _with(STUDY_FLAGS_CTE, TYPED_STATS_CTE) + """
, cc AS (
  SELECT s.study_id, s.SNP,
    CASE WHEN m.has_ncas THEN s.NCAS ELSE m.n_cases END AS NCAS,
    CASE WHEN m.has_ncon THEN s.NCON ELSE m.n_controls END AS NCON
  FROM stats s JOIN meta m USING (study_id) WHERE m.binary_trait
)
SELECT study_id, SNP, NCAS, NCON,
  CASE WHEN NCAS > 0 AND NCON > 0 THEN 4 / (1 / NCAS + 1 / NCON) END AS NEFF
FROM cc
"""

PROFILE_SUMSTATS = _with(STUDY_FLAGS_CTE, TYPED_STATS_CTE) + """
, longv AS (
  SELECT study_id, c.column_name, c.v FROM stats,
  LATERAL (VALUES ('ORIGBP', CAST(ORIGBP AS DOUBLE)), ('FREQ', FREQ), ('INFO', INFO), ('N', N),
                  ('NCAS', NCAS), ('NCON', NCON), ('BETA', BETA), ('OR', "OR"), ('SE', SE), ('P', P))
    AS c(column_name, v)
)
SELECT l.study_id, l.column_name, count(*) AS rows, count(*) - count(l.v) AS nulls,
  min(l.v) AS min_value, max(l.v) AS max_value
FROM longv l JOIN meta m ON m.study_id = l.study_id AND list_contains(m.hdr, l.column_name)
GROUP BY l.study_id, l.column_name
"""

# Exact distinct ids per study; the Spark job's estimate must lie within 5%.
EXACT_DISTINCT_VARIANTS = (
    "SELECT study_id, count(DISTINCT SNP) AS approx_snps FROM assoc_stats GROUP BY study_id"
)

PREPARE_VARIANT_MAP = """
WITH d AS (SELECT DISTINCT SNP, CHR, BP, A1, A2 FROM target_variants)
SELECT SNP, any_value(CHR) AS CHR, any_value(BP) AS BP, any_value(A1) AS A1, any_value(A2) AS A2
FROM d GROUP BY SNP HAVING count(*) = 1
"""

_MATCHED_CTE = """
, dedup AS (
  SELECT * FROM harmonised QUALIFY count(*) OVER (PARTITION BY study_id, SNP) = 1
),
vmap AS (
  SELECT SNP, any_value(CHR) AS CHR, any_value(A1) AS T1, any_value(A2) AS T2
  FROM (SELECT DISTINCT SNP, CHR, BP, A1, A2 FROM target_variants) GROUP BY SNP HAVING count(*) = 1
),
cand AS (
  SELECT d.*, v.T1, v.T2,
    CASE WHEN m.has_beta THEN d.BETA WHEN m.has_or AND d."OR" > 0 THEN ln(d."OR") END AS eff,
    translate(d.A1, 'ACGT', 'TGCA') AS C1, translate(d.A2, 'ACGT', 'TGCA') AS C2
  FROM dedup d JOIN vmap v ON v.SNP = d.SNP AND v.CHR = d.CHR JOIN meta m ON m.study_id = d.study_id
),
matched AS (
  SELECT study_id, SNP, T1 AS A1, T2 AS A2,
    CASE WHEN A1 = T1 AND A2 = T2 THEN eff
         WHEN A2 = T1 AND A1 = T2 THEN -eff
         WHEN C1 = T1 AND C2 = T2 THEN eff
         ELSE -eff END AS effect,
    NOT (A1 = T1 AND A2 = T2) AND NOT (A2 = T1 AND A1 = T2) AS flipped,
    NOT (A1 = T1 AND A2 = T2) AND ((A2 = T1 AND A1 = T2) OR NOT (C1 = T1 AND C2 = T2)) AS reversed
  FROM cand
  WHERE (A1 = T1 AND A2 = T2) OR (A2 = T1 AND A1 = T2) OR (C1 = T1 AND C2 = T2) OR (C2 = T1 AND C1 = T2)
)"""

MATCH_ALLELES = _HARMONISE + _MATCHED_CTE + " SELECT * FROM matched"

MATCH_LOG = _HARMONISE + _MATCHED_CTE + """
, c AS (SELECT study_id, count(*) AS candidates FROM dedup GROUP BY study_id),
mm AS (
  SELECT study_id, count(*) AS matched, count(*) FILTER (WHERE flipped) AS flipped,
         count(*) FILTER (WHERE reversed) AS reversed
  FROM matched GROUP BY study_id
)
SELECT c.study_id, c.candidates, coalesce(mm.matched, 0) AS matched,
  coalesce(mm.flipped, 0) AS flipped, coalesce(mm.reversed, 0) AS reversed,
  c.candidates - coalesce(mm.matched, 0) AS unmatched
FROM c LEFT JOIN mm USING (study_id)
"""

SCORE_RAW_EFFECTS = _HARMONISE + _MATCHED_CTE + """
SELECT m.study_id, g.sample_id, sum(g.dosage * m.effect) AS score, count(*) AS variants_used
FROM matched m JOIN genotype_dosages g ON g.SNP = m.SNP
WHERE g.dosage IS NOT NULL
GROUP BY m.study_id, g.sample_id
"""

_MANIFEST_CTE = """
manifest AS (
  SELECT study_id, score_name,
    CASE WHEN lower(trim(model)) IN ('inf', 'auto', 'both') THEN lower(trim(model)) ELSE 'both' END AS model,
    request_id, requested_at
  FROM score_requests
  QUALIFY row_number() OVER (PARTITION BY study_id ORDER BY requested_at DESC, request_id DESC) = 1
      AND lower(trim(action)) <> 'remove'
)"""

MANIFEST_UPSERT = "WITH" + _MANIFEST_CTE + " SELECT * FROM manifest"

SCORE_BATCH = _HARMONISE + _MATCHED_CTE + "," + _MANIFEST_CTE + """
SELECT x.score_name, m.study_id, x.model, g.sample_id, sum(g.dosage * m.effect) AS score,
  count(*) AS variants_used
FROM matched m JOIN manifest x USING (study_id) JOIN genotype_dosages g ON g.SNP = m.SNP
WHERE g.dosage IS NOT NULL
GROUP BY x.score_name, m.study_id, x.model, g.sample_id
"""

LD_RESTRICT = _HARMONISE + _MATCHED_CTE + """
SELECT a.study_id, e.block, e.i, e.j, e.r
FROM ld_entries e JOIN matched a ON a.SNP = e.i JOIN matched b ON b.SNP = e.j AND b.study_id = a.study_id
"""

LD_SCORES = _HARMONISE + _MATCHED_CTE + """
, restricted AS (
  SELECT a.study_id, e.i, e.j, e.r
  FROM ld_entries e JOIN matched a ON a.SNP = e.i JOIN matched b ON b.SNP = e.j AND b.study_id = a.study_id
),
ends AS (
  SELECT study_id, i AS SNP, r * r AS r2 FROM restricted
  UNION ALL SELECT study_id, j, r * r FROM restricted WHERE i <> j
)
SELECT m.study_id, m.SNP, coalesce(sum(e.r2), 0) AS ld_score
FROM matched m LEFT JOIN ends e ON e.study_id = m.study_id AND e.SNP = m.SNP
GROUP BY m.study_id, m.SNP
"""

# Query name -> statement, for the queries above.
QUERIES = {
    "read_sumstats": READ_SUMSTATS,
    "uppercase_alleles": UPPERCASE_ALLELES,
    "iupac_codes": IUPAC_CODES,
    "complement_alleles": COMPLEMENT_ALLELES,
    "drop_ambiguous": DROP_AMBIGUOUS,
    "read_reference": READ_REFERENCE,
    "split_locus": SPLIT_LOCUS,
    "detect_keys": DETECT_KEYS,
    "build_match_rates": BUILD_MATCH_RATES,
    "detect_build": DETECT_BUILD,
    "harmonise_variants": HARMONISE_VARIANTS,
    "resolve_strand": RESOLVE_STRAND,
    "harmonise_study_report": HARMONISE_STUDY_REPORT,
    "filter_info": FILTER_INFO,
    "filter_maf": FILTER_MAF,
    "filter_ref_maf": FILTER_REF_MAF,
    "filter_freq_diff": FILTER_FREQ_DIFF,
    "discordant_freqs": DISCORDANT_FREQS,
    "filter_p": FILTER_P,
    "drop_duplicate_ids": DROP_DUPLICATE_IDS,
    "filter_n": FILTER_N,
    "variant_study_coverage": VARIANT_STUDY_COVERAGE,
    "strand_log": STRAND_LOG,
    "standardise_columns": STANDARDISE_COLUMNS,
    "check_data_files": CHECK_DATA_FILES,
    "add_maf": ADD_MAF,
    "add_effective_n": ADD_EFFECTIVE_N,
    "profile_sumstats": PROFILE_SUMSTATS,
    "prepare_variant_map": PREPARE_VARIANT_MAP,
    "match_alleles": MATCH_ALLELES,
    "match_log": MATCH_LOG,
    "score_raw_effects": SCORE_RAW_EFFECTS,
    "manifest_upsert": MANIFEST_UPSERT,
    "score_batch": SCORE_BATCH,
    "ld_restrict": LD_RESTRICT,
    "ld_scores": LD_SCORES,
}
