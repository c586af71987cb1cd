"""City name repair.

Export files garble city names in three ways: a 6-character junk token in
front (``k3x9qa Juniper Flats``), trailing blanks, and abbreviations
(``Juniper Fl``). Files without a city column carry the city in their path
instead: a manual-drop folder name, or a file stem such as
``juniper_flats_active.csv``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Abbreviated city spellings seen in exports, and the names they stand for.
CITY_ALIASES = {
    "Juniper Fl": "Juniper Flats",
    "Pinecrest Rdg": "Pinecrest Ridge",
    "Copper Msa": "Copper Mesa",
}

# A leading word of exactly six letters or digits, followed by more words, that
# holds a digit or no capital letter. Names such as "Copper Mesa" survive.
JUNK_PREFIX = r"^(?=[a-z]{6}\s|[A-Za-z]*[0-9])[A-Za-z0-9]{6}\s+(.+)$"


def canonical_city(raw: Column, aliases: dict[str, str] | None = None) -> Column:
    """Trim, drop a junk leading word, then expand known abbreviations. Case is kept."""
    trimmed = F.trim(raw)
    rest = F.regexp_extract(trimmed, JUNK_PREFIX, 1)
    repaired = F.when(rest != "", F.trim(rest)).otherwise(trimmed)
    mapping = CITY_ALIASES if aliases is None else aliases
    expr = None
    for short, full in mapping.items():
        expr = (F.when(repaired == short, F.lit(full)) if expr is None
                else expr.when(repaired == short, F.lit(full)))
    return repaired if expr is None else expr.otherwise(repaired)


def city_from_path(path: Column, manual_folder: str = "manual") -> Column:
    """City implied by an export path.

    ``.../<manual_folder>/<City Name>/<file>`` gives the folder name;
    otherwise the file stem without ``_active``/``_sold``, underscores as
    spaces, in title case.
    """
    folder = F.regexp_extract(path, rf"(?:^|/){manual_folder}/([^/]+)/[^/]*$", 1)
    stem = F.regexp_extract(path, r"([^/]*?)(?:\.[^./]*)?$", 1)
    bare = F.regexp_replace(stem, r"_(active|sold)", "")
    from_stem = F.initcap(F.regexp_replace(bare, "_", " "))
    return F.when(folder != "", folder).otherwise(from_stem)


def city_slug(city: Column) -> Column:
    """Lower case with underscores, as used in export file and folder names."""
    return F.coalesce(
        F.nullif(F.regexp_replace(F.lower(F.trim(city)), r"[^a-z0-9]+", "_"), F.lit("")),
        F.lit("unknown"),
    )
