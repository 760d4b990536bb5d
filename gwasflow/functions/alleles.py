"""Allele text helpers, all as JVM-side Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Nucleotide code of an unordered pair of single-base alleles (IUPAC).
IUPAC_PAIRS = {
    ("A", "T"): "W",
    ("C", "G"): "S",
    ("A", "G"): "R",
    ("C", "T"): "Y",
    ("G", "T"): "K",
    ("A", "C"): "M",
}

# Codes of pairs that keep their meaning on the opposite strand only when
# both alleles are complemented; W and S pairs are strand-ambiguous.
UNAMBIGUOUS_CODES = ("R", "Y", "K", "M")

# Code pairs that describe the same variant reported on opposite strands.
STRAND_FLIP_CODES = (("R", "Y"), ("Y", "R"), ("K", "M"), ("M", "K"))

_LOWER = "abcdefghijklmnopqrstuvwxyz"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def upper_allele(c) -> Column:
    """Upper-case ASCII letters a-z only; other characters are kept."""
    return F.translate(_col(c), _LOWER, _UPPER)


def _pair_map() -> Column:
    entries = []
    for (a, b), code in IUPAC_PAIRS.items():
        entries += [F.lit(f"{a}/{b}"), F.lit(code), F.lit(f"{b}/{a}"), F.lit(code)]
    return F.create_map(*entries)


def iupac_code(a1, a2) -> Column:
    """Code of the unordered pair (a1, a2); null for anything but two
    different single bases.  Inputs are expected upper-cased."""
    # 'x/y' is three characters only when both alleles are one character.
    return F.element_at(_pair_map(), F.concat(_col(a1), F.lit("/"), _col(a2)))


def complement_base(c) -> Column:
    """Strand complement of a single base (A-T, C-G); null otherwise."""
    c = _col(c)
    return F.when(c.isin("A", "C", "G", "T"), F.translate(c, "ACGT", "TGCA"))


def is_strand_flip(code, ref_code) -> Column:
    """True when the two codes describe one variant on opposite strands."""
    code, ref_code = _col(code), _col(ref_code)
    cond = F.lit(False)
    for a, b in STRAND_FLIP_CODES:
        cond = cond | ((code == a) & (ref_code == b))
    return cond
