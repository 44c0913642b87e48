"""Column expressions for normalising and tokenising text."""

from string import ascii_letters, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholders the sources use for missing values. Matching is exact, so "NaN" is a valid value.
NULL_TOKENS = ("NAN", "nan", "", " ")

# Suffixes that indicate a company's legal form.
LEGAL_FORMS = (
    "CO",
    "COMPANY",
    "CORP",
    "CORPORATION",
    "INC",
    "INCORPORATED",
    "LLC",
    "LTD",
)

# Characters are enumerated because Java matches an explicit list five times faster than multiple ranges.
SPECIAL_CHARACTER_PATTERN = f"[^{ascii_letters}{digits} ]"

# Matches any run of whitespace other than a single space.
_IRREGULAR_WHITESPACE_PATTERN = r"[\t-\r]\s*| \s+"

# A store number either follows NO or STORE, or ends the name. The 66 in ROUTE 66 DINER is part of the name.
_STORE_NUMBER_PATTERN = (
    rf" (?:NO|STORE) \d{{2,}}\b| \d{{2,}}(?=(?: (?:{'|'.join(LEGAL_FORMS)})\b)*+$)"
)
_TRADE_NAME_NOISE_PATTERN = f"^(?:.* DBA )?(?:THE )?|{_STORE_NUMBER_PATTERN}"


def is_null_token(column: str) -> Column:
    """Check whether the value of ``column`` is one of the `NULL_TOKENS`."""
    return F.expr(f"`{column}` IN {NULL_TOKENS}")


def null_if_missing(column: str) -> Column:
    """Replace `NULL_TOKENS` in ``column`` with null."""
    return F.expr(f"if(`{column}` IN {NULL_TOKENS}, NULL, `{column}`)")


def plain_text(column: str) -> Column:
    """Normalise a raw column to uppercase letters, digits and spaces. Missing values become null.

    Whitespace is collapsed before special characters are removed, so ``"a & b"`` keeps two
    spaces and ``"###"`` becomes an empty string, not null. A single check skips both steps
    for values that need neither, which is the common case.
    """
    quoted_col = f"`{column}`"
    is_dirty = f"{quoted_col} RLIKE '{SPECIAL_CHARACTER_PATTERN}' OR contains({quoted_col}, '  ')"
    cleaned_sql = f"regexp_replace(upper(regexp_replace({quoted_col}, r'{_IRREGULAR_WHITESPACE_PATTERN}', ' ')), '{SPECIAL_CHARACTER_PATTERN}', '')"
    return F.expr(
        f"if({quoted_col} IN {NULL_TOKENS}, NULL, trim(if({is_dirty}, {cleaned_sql}, upper({quoted_col}))))"
    )


def normalize_zipcode(zipcode: Column | str) -> Column:
    """Restore missing leading zeros and drop any ZIP+4 extension."""
    return F.lpad(zipcode, 5, "0")


def trim_to_null(column: str) -> Column:
    """Trim ``column``, returning null if the result is empty."""
    return F.expr(f"nullif(trim(`{column}`), '')")


def words(text: Column | str) -> Column:
    """Split ``text`` on spaces, dropping empty tokens and preserving order."""
    return F.array_remove(F.split(text, " "), "")


def first_word(text: Column | str) -> Column:
    """Return the text before the first space (an address's house number), or all of it if there is no space."""
    return F.substring_index(text, " ", 1)


def last_word(text: Column | str) -> Column:
    """Return the text after the last space, or all of it if there is no space."""
    return F.substring_index(text, " ", -1)


def after_first_word(text: Column | str) -> Column:
    """Return the text after the first space (an address's street), or all of it if there is no space."""
    return F.substr(text, F.instr(text, " ") + 1)


def trigrams(text: Column | str) -> Column:
    """Return the distinct character trigrams, or an empty array for text shorter than three characters."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(r"(?s)(?=(...))."), 1))


def without_legal_forms(plain_name: Column | str) -> Column:
    """Strip all trailing legal suffixes from a normalised name. The first word is always kept."""
    return F.regexp_replace(plain_name, rf"(?: ++(?:{'|'.join(LEGAL_FORMS)})\b)++$", "")


def trading_name(plain_name: Column | str) -> Column:
    """Extract the trading name by removing the owner ("... DBA"), a leading THE, store numbers and legal suffixes."""
    return without_legal_forms(
        F.regexp_replace(
            F.array_join(words(plain_name), " "), _TRADE_NAME_NOISE_PATTERN, ""
        )
    )
