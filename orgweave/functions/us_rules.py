"""Built-in rules for US addresses and business names, used when no rule tables are provided.

Rule order matters: ``NHWY`` becomes ``N HIGHWAY`` before ``N`` becomes ``NORTH``.
"""

from orgweave.functions.rewrites import RewriteRule
from orgweave.functions.rules import BrandRule, RuleSet

# Postal abbreviation patterns and their expansions, in the order they are applied.
ADDRESS_REWRITES = (
    (r"\bRD\b", "ROAD"),
    (r"\bSTE\b", "SUITE"),
    (r"\bSUITE\s*(\d+)\b", "SUITE $1"),
    (r"\bDR\b", "DRIVE"),
    (r"\b(ST|STE|STR)\b", "STREET"),
    (r"\b(AV|AVE|AVENU)\b", "AVENUE"),
    (r"\bBLVD\b", "BOULEVARD"),
    (r"\bBLVD(\d+)\b", "BOULEVARD $1"),
    (r"\bBLVD(\S+)\b", "BOULEVARD $1"),
    (r"(\S*?)BLVD", "$1 BOULEVARD"),
    (r"\b(HWY|HIGHWY|HGHWY|HWYUS|HWYY|HWYS|USHWY|HWYHWY|KHWY)\b", "HIGHWAY"),
    (r"\bHWY(\d+)\b", "HIGHWAY $1"),
    (r"\bNHWY\b", "N HIGHWAY"),
    (r"\bSHWY\b", "S HIGHWAY"),
    (r"\bWHWY\b", "W HIGHWAY"),
    (r"\bEHWY\b", "E HIGHWAY"),
    (r"\bTHWY\b", "T HIGHWAY"),
    (r"\bMILITARYHWY\b", "MILITARY HIGHWAY"),
    (r"\bFEDERALHWY\b", "FEDERAL HIGHWAY"),
    (r"\bNCHWY\b", "NC HIGHWAY"),
    (r"(\d+)\s*HWY\b", "$1 HIGHWAY"),
    (r"\bHWY(\d+[A-Za-z]?)\b", "$1 HIGHWAY"),
    (r"\bHWYUNIT\b", "HIGHWAY UNIT"),
    (r"\bN\b", "NORTH"),
    (r"\bS\b", "SOUTH"),
    (r"\bE\b", "EAST"),
    (r"\bW\b", "WEST"),
    (r"\bNE\b", "NORTH EAST"),
    (r"\bSE\b", "SOUTH EAST"),
    (r"\bNW\b", "NORTH WEST"),
    (r"\bSW\b", "SOUTH WEST"),
    (r"\bCIR\b", "CIRCLE"),
    (r"\bEST\b", "ESTATE"),
    (r"\b(PKWY|PKY|PKWAY|PWY)\b", "PARKWAY"),
    (r"\b(FWY|FRWY)\b", "FREEWAY"),
    (r"\bLK\b", "LAKE"),
    (r"\bLN\b", "LANE"),
    (r"\bMT\b", "MOUNT"),
    (r"\bPT\b", "POINT"),
    (r"\bWY\b", "WAY"),
)

# A trailing INC is stripped first, even if attached directly to the name; any preceding space is kept.
ATTACHED_INC_REWRITE = (r"^(..+)INC$", "$1")

# Legal suffixes, grouped into the three passes that strip them from the end of a name.
SUFFIX_PASSES = (
    ("LLC", "CORPORATION", "INCORPORATED", "COMPANY LTD", "CO LTD", "LTD"),
    (
        "INC",
        "LLC",
        "CORPORATION",
        "CORP",
        "INCORPORATED",
        "COMPANY LTD",
        "CO LTD",
        "LTD",
    ),
    ("INC", "LLC"),
)

# Well-known chains in precedence order, as (pass_no, match_kind, needle, second_needle, brand).
# The misspelling FRONTERA PRODUCEE is kept for compatibility with existing master tables.
BRANDS = (
    (1, "starts", "SUBWAY", None, "SUBWAY"),
    (1, "starts", "WALMART", None, "WALMART"),
    (1, "starts", "WAL MART", None, "WALMART"),
    (1, "starts", "HOLIDAY INN EXPRESS", None, "HOLIDAY INN EXPRESS"),
    (1, "starts", "HOLIDAY INN", None, "HOLIDAY INN"),
    (2, "contains", "DUNKIN DO", None, "DUNKIN DONUTS"),
    (2, "contains", "DUNKIN DU", None, "DUNKIN DONUTS"),
    (2, "starts", "DUNKIN", None, "DUNKIN DONUTS"),
    (2, "contains", "PIZZA HUT", None, "PIZZA HUT"),
    (2, "contains", "MCDONALDS", None, "MCDONALDS"),
    (2, "contains", "DOMINOS", None, "DOMINOS PIZZA"),
    (2, "contains", "BURGER KING", None, "BURGER KING"),
    (2, "contains", "WENDYS", "DBA", "WENDYS"),
    (2, "contains", "KENTUCKY FRIED CHICKEN", None, "KENTUCKY FRIED CHICKEN"),
    (2, "contains", "KFC", None, "KENTUCKY FRIED CHICKEN"),
    (2, "contains", "PAPA JOHNS PIZZA", None, "PAPA JOHNS PIZZA"),
    (2, "contains", "DAIRY QUEEN", None, "DAIRY QUEEN"),
    (2, "contains", "CHICK FIL A", None, "CHICK FIL A"),
    (2, "contains", "ARBYS", None, "ARBYS"),
    (
        2,
        "contains",
        "APPLEBEES NEIGHBORHOOD",
        None,
        "APPLEBEES NEIGHBORHOOD GRILL AND BAR",
    ),
    (2, "contains", "JIMMY JOHNS", None, "JIMMY JOHNS"),
    (2, "contains", "US PROTECT", None, "US PROTECT"),
    (2, "contains", "USPROTECT", None, "US PROTECT"),
    (2, "starts", "U S PROTECT", None, "US PROTECT"),
    (
        2,
        "contains",
        "UNITED STATES POSTAL SERVICE",
        None,
        "UNITED STATES POSTAL SERVICE",
    ),
    (2, "contains", "US POSTAL SERVICE", None, "UNITED STATES POSTAL SERVICE"),
    (2, "starts", "USPS", None, "UNITED STATES POSTAL SERVICE"),
    (2, "contains", "RIO FRESH", None, "RIO FRESH PRODUCE"),
    (2, "contains", "FRONTERA PRODUCE", None, "FRONTERA PRODUCEE"),
    (2, "contains", "SLM TRANS", None, "SLM TRANS"),
    (2, "contains", "UNITED AIRLINES", None, "UNITED AIRLINES"),
    (2, "contains", "GENERAL MOTORS", None, "GENERAL MOTORS"),
    (2, "contains", "CVS", None, "CVS PHARMACY"),
    (2, "contains", "WALGREENS", None, "WALGREENS PHARMACY"),
    (2, "contains", "7 ELEVEN", None, "7 ELEVEN"),
    (2, "contains", "QUALITY INN", None, "QUALITY INN"),
    (2, "contains", "OUTBACK STEAKHOUSE", None, "OUTBACK STEAKHOUSE"),
    (2, "contains", "SUPER 8 MOTEL", None, "SUPER 8 MOTEL"),
    (2, "contains", "IHOP", None, "INTERNATIONAL HOUSE OF PANCAKES"),
    (
        2,
        "contains",
        "INTERNATIONAL HOUSE OF PANCAKES",
        None,
        "INTERNATIONAL HOUSE OF PANCAKES",
    ),
    (2, "contains", "SONIC DRIVE IN", None, "SONIC DRIVE IN"),
    (2, "contains", "DENNYS", None, "DENNYS"),
    (2, "contains", "JERSEY MIKES SUBS", None, "JERSEY MIKES SUBS"),
    (2, "contains", "LITTLE CAESARS", None, "LITTLE CAESARS"),
    (2, "contains", "ZAXBYS", None, "ZAXBYS"),
    (2, "contains", "MOES SOUTHWEST GRILL", None, "MOES SOUTHWEST GRILL"),
    (2, "contains", "BEEF O BRADYS", None, "BEEF O'BRADYS"),
    (2, "contains", "HUDDLE HOUSE", None, "HUDDLE HOUSE"),
    (2, "contains", "BLAZE PIZZA", None, "BLAZE PIZZA"),
)


def build_us_rules() -> RuleSet:
    """Build a sequentially numbered rule set from this module's constants."""
    suffix_rewrites = [
        ATTACHED_INC_REWRITE,
        *(
            (rf"\s+{suffix}\s*$", "")
            for suffix_pass in SUFFIX_PASSES
            for suffix in suffix_pass
        ),
    ]
    rewrites = [("address", *rule) for rule in ADDRESS_REWRITES] + [
        ("entity", *rule) for rule in suffix_rewrites
    ]
    return RuleSet(
        [RewriteRule(rule_no, *rule) for rule_no, rule in enumerate(rewrites, 1)],
        [BrandRule(rule_no, *rule) for rule_no, rule in enumerate(BRANDS, 1)],
    )
