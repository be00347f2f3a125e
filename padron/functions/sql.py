"""DuckDB equivalents of the cell parsing rules, for the independent reference queries in the ``sql`` modules.

Those queries are used only in tests. They are written for readability and never run on Spark.
"""

from __future__ import annotations

WHITE_SPACE = r"\t\n\x0b\f\r\x{85}\pZ"

FARM_EDGES = "[10, 100, 200, 300, 500, 1000, 1250, 2500]"
HOLDING_EDGES = "[10, 100, 200, 500, 1000, 2500, 5000]"

# Unit tokens in order of precedence, each mapped to the expression that converts an amount x to hectares.
_UNIT_CONVERSIONS = {
    "MC": "{x} / {square_metres}",
    "H": "{x}",
    "h": "{x}",
    "1/2": "0.5",
    "CC": "{x} * 1.68",
    "cc": "{x} * 1.68",
    "METROS": "{x} / 1000",
    "M": "{x} / 1000",
    "m": "{x} / 1000",
}


def each(template: str, names: tuple[str, ...] | str, separator: str = ", ") -> str:
    """Substitute each name for ``{0}`` in the template and join the results."""
    return separator.join(template.replace("{0}", name) for name in names)


def number(cell: str) -> str:
    is_numeric = rf"regexp_full_match({cell}, '[\s\x0b]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\x0b]*')"
    return f"(CASE WHEN {is_numeric} AND isfinite(try_cast({cell} AS DOUBLE)) THEN try_cast({cell} AS DOUBLE) END)"


def points(cell: str) -> str:
    return f"replace({cell}, ',', '.')"


def _amount_pattern(unit: str) -> str:
    return rf"'(\d+\.?\d*)[\s\x0b]*{unit}'"


def token(text: str) -> str:
    branches = (
        f"WHEN regexp_matches({text}, {_amount_pattern(unit)}) THEN '{unit}'"
        for unit in _UNIT_CONVERSIONS
    )
    return f"(CASE {' '.join(branches)} END)"


def parse_quantity_sql(text: str, square_metres: int = 1000) -> str:
    def build_branch(unit: str, template: str) -> str:
        amount = (
            f"try_cast(regexp_extract({text}, {_amount_pattern(unit)}, 1) AS DOUBLE)"
        )
        hectares = template.format(x=amount, square_metres=square_metres)
        return f"WHEN regexp_matches({text}, {_amount_pattern(unit)}) THEN {hectares}"

    return f"(CASE {' '.join(build_branch(unit, template) for unit, template in _UNIT_CONVERSIONS.items())} END)"


def tenure(cell: str) -> str:
    return f"coalesce(nullif(upper(substr({cell}, 1, 1)), ''), 'N')"


def size_class(hectares: str, edges: str = FARM_EDGES) -> str:
    return f"(CASE WHEN {hectares} >= 0 THEN 1 + len([edge FOR edge IN {edges} IF edge < {hectares}]) END)::INT"


def normalize_text_sql(text: str) -> str:
    # DuckDB recomposes Hangul syllables after stripping accents, so decompose them arithmetically.
    idx = "(unicode(c) - 44032)"
    jamo = f"chr(4352 + {idx} // 588) || chr(4449 + {idx} % 588 // 28) || if({idx} % 28 > 0, chr(4519 + {idx} % 28), '')"
    chars = f"[if({idx} BETWEEN 0 AND 11171, {jamo}, c) FOR c IN string_split(strip_accents({text}), '')]"
    return f"trim(regexp_replace(lower(array_to_string({chars}, '')), '[{WHITE_SPACE}]+', ' ', 'g'), ' ')"
