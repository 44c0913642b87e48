"""Build skip-chain graphs from texts (Sutton and McCallum, 2004).

Adjacent tokens are connected by chain edges. A token next to a cue word, as in "Dr. Okafor", is also connected
by skip edges to identical or similar tokens ("OKAFOR", "Okafors") anywhere in the document. Features use token
shapes, separators and cue word classes, never the words themselves, so they generalise to unseen names.
"""

import math
from typing import NamedTuple

import numpy as np

from orgweave.llm.arrays import expand_runs, combine_hashes, run_lengths
from orgweave.llm.personal_data.random_field import Edges, Graph
from orgweave.llm.words import (
    NOT_WHITE_SPACE,
    Words,
    build_character_table,
    to_code_points,
)

# Words that often appear next to personal data, grouped by class.
CUE_WORDS = {
    "title": "mr mrs ms miss dr prof professor sir herr frau monsieur madame mme señor señora sra",
    "greeting": "dear hello hi regards sincerely thanks bonjour hola hallo",
    "role": "name surname author patient customer employee signed contact named nom nombre",
    "given name": (
        "ahmed alice anna bob carlos carmen charles daniel david elizabeth emily emma fatima james jane jennifer john "
        "joseph juan julia klaus laura linda maria marie mary michael mohammed olivia patricia paul peter pierre priya "
        "richard robert sarah sophie susan thomas william wolfgang"
    ),
    "speech": "said says wrote replied asked told explained",
    "secret": "password passwd passphrase pwd token secret key apikey api_key api-key access_token bearer passwort",
    "account": "user username login handle nickname",
    "number": "ssn passport iban account licence license",
    "copula": "is was number",
    "function word": "the he she it they we i you this that who",
    "street": "street road avenue lane drive boulevard",
}
CUE_IDS = {name: cue_id for cue_id, name in enumerate(["none", *CUE_WORDS])}

SHAPES = (
    LOWER,
    CAPITALISED,
    INITIAL,
    CAPITALS,
    MIXED_CASE,
    SHORT_NUMBER,
    LONG_NUMBER,
    CODE,
    LONG_CODE,
) = range(9)
GAPS = BLANK, COMMA, FULL_STOP, ASSIGNMENT, AT_SIGN, APOSTROPHE, OTHER_GAP, NEW_LINE = (
    range(8)
)

_MAX_NAME_TOKENS = 4
_SMALL, _CAPITAL, _DIGIT, _JOINER = 1, 2, 4, 8


def _classify_character(char: str) -> int:
    """Return the character's kind flag. Tokens consist of alphanumerics and of joiners between two alphanumerics."""
    if char.isalpha():
        return _CAPITAL if char.isupper() else _SMALL
    return _DIGIT if char.isdigit() else _JOINER * (char in "-_.@/+")


_CHARACTER_KIND_TABLE = build_character_table(_classify_character, np.uint8)
# The gap between two tokens takes the highest class among its characters. Quotes are treated as blanks.
_GAP_BY_CHARACTER = {
    " ": BLANK,
    "\t": BLANK,
    '"': BLANK,
    "'": BLANK,
    "’": BLANK,
    ",": COMMA,
    ".": FULL_STOP,
    ":": ASSIGNMENT,
}
_GAP_BY_CHARACTER |= {"=": ASSIGNMENT, "@": AT_SIGN, "\n": NEW_LINE}
_GAP_TABLE = build_character_table(
    lambda char: _GAP_BY_CHARACTER.get(char, OTHER_GAP), np.uint8
)

# Each feature template combines (attribute, offset from the current token) pairs.
_FEATURE_TEMPLATES = (
    (("cued", 0),),
    (("shape", 0),),
    (("shape", 0), ("gap", 0)),
    (("shape", 0), ("cue", 0)),
    (("shape", 0), ("gap", 0), ("cue", -1)),
    (("shape", 0), ("gap", 0), ("cue", -1), ("cue", -2)),
    (("shape", 0), ("gap", 1), ("cue", 1)),
    (("shape", 0), ("gap", 1), ("shape", 1), ("cue", 2)),
)
_ATTRIBUTE_CARDINALITIES = {
    "shape": len(SHAPES),
    "gap": len(GAPS),
    "cue": len(CUE_IDS),
    "cued": 2,
}
FEATURE_COUNT = sum(
    math.prod(_ATTRIBUTE_CARDINALITIES[name] for name, _ in template)
    for template in _FEATURE_TEMPLATES
)


def _build_cue_index() -> tuple[np.ndarray, np.ndarray]:
    """Build a collision-free hash table of the cue words, returned as arrays of hashes and classes."""
    words = Words.of(list(CUE_WORDS.values()), NOT_WHITE_SPACE)
    [hashes] = words.hashes()
    size = next(
        1 << bits
        for bits in range(10, 30)
        if len(np.unique(hashes % (1 << bits))) == len(hashes)
    )
    slots = np.zeros(size, np.uint64)
    classes = np.zeros(size, np.uint8)
    slots[hashes % size], classes[hashes % size] = hashes, words.owners + 1
    return slots, classes


_CUE_HASHES, _CUE_CLASSES = _build_cue_index()


class TokenGraph(NamedTuple):
    """A graph with each node's text index, start and end offsets, and whether it can extend the previous node's span."""

    graph: Graph
    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    runs_on: np.ndarray


def build_token_graph(texts: list[str]) -> TokenGraph:
    """Build one graph for all texts. Only cued tokens and their repeats become nodes, so no others can be tagged."""
    codes, text_starts = to_code_points(texts)
    kinds = _CHARACTER_KIND_TABLE.take(codes, mode="clip")
    in_token = (kinds & ~np.uint8(_JOINER)) > 0
    in_token[1:-1] |= (kinds[1:-1] == _JOINER) & in_token[:-2] & in_token[2:]
    tokens = Words(codes, text_starts, in_token)
    ends_in_s = np.isin(codes[tokens.ends - 1], [ord("s"), ord("S")])
    hashes, stem_hashes = tokens.hashes(tokens.ends - tokens.starts - ends_in_s)
    slots = hashes.view(np.int64) & len(_CUE_HASHES) - 1
    shapes = _classify_shapes(tokens, kinds)
    gaps = _classify_gaps(tokens)
    cues = _CUE_CLASSES[slots] * (_CUE_HASHES[slots] == hashes)

    can_continue = (
        (gaps == BLANK)
        | (gaps == APOSTROPHE)
        | (gaps == FULL_STOP) & (np.roll(shapes, 1) == INITIAL)
    )
    is_cued = _find_cued_tokens(shapes, gaps, cues, can_continue)
    word_keys = combine_hashes(stem_hashes, tokens.owners)
    nodes = np.flatnonzero(np.isin(word_keys, word_keys[is_cued]))
    word_keys = word_keys[nodes]

    can_continue = can_continue[nodes] & (np.diff(nodes, prepend=-2) == 1)
    chained = np.flatnonzero(can_continue)
    edges = [
        Edges(chained - 1, chained, np.ones(len(chained))),
        _build_skip_edges(word_keys, is_cued[nodes]),
    ]
    features = _compute_feature_ids(
        {"shape": shapes, "gap": gaps, "cue": cues, "cued": is_cued},
        nodes,
        tokens.owners,
    )
    text_ids = tokens.owners[nodes]
    starts = tokens.starts[nodes] - text_starts[text_ids]
    ends = tokens.ends[nodes] - text_starts[text_ids]
    return TokenGraph(Graph(features, edges), text_ids, starts, ends, can_continue)


def _find_cued_tokens(
    shapes: np.ndarray, gaps: np.ndarray, cues: np.ndarray, can_continue: np.ndarray
) -> np.ndarray:
    """Flag tokens indicated by a cue on the same line. Lowercase tokens qualify only as secrets or accounts."""
    same_line = gaps != NEW_LINE

    def shift_right(mask: np.ndarray) -> np.ndarray:
        return np.roll(mask, 1) & same_line

    def shift_left(mask: np.ndarray) -> np.ndarray:
        return np.roll(mask & same_line, -1)

    def follows_cue(*classes: str) -> np.ndarray:
        is_after_cue = shift_right(_is_cue(cues, *classes))
        return is_after_cue | shift_right(is_after_cue & _is_cue(cues, "copula"))

    is_street = _is_cue(cues, "street")
    is_cued = (
        follows_cue("title", "greeting", "role", "number")
        | _is_cue(cues, "given name")
        | is_street
    )
    is_cued |= shift_left(
        _is_cue(cues, "speech", "street")
        | shift_left(_is_cue(cues, "speech", "street"))
    )
    is_cued &= shapes != LOWER
    for _ in range(_MAX_NAME_TOKENS - 1):
        is_cued |= shift_right(is_cued) & can_continue & (shapes != LOWER)
    return is_cued | follows_cue("secret", "account") | (gaps == AT_SIGN)


def _compute_feature_ids(
    attributes: dict[str, np.ndarray], nodes: np.ndarray, text_ids: np.ndarray
) -> np.ndarray:
    """Return each node's feature id for each template. Positions outside a text are treated as line breaks."""
    observations = {}
    for name, token_offset in {
        observation for template in _FEATURE_TEMPLATES for observation in template
    }:
        indices = np.clip(nodes + token_offset, 0, len(text_ids) - 1)
        in_bounds = (indices == nodes + token_offset) & (
            text_ids[indices] == text_ids[nodes]
        )
        observations[name, token_offset] = np.where(
            in_bounds, attributes[name][indices], NEW_LINE if name == "gap" else 0
        )
    features, offset = [], 0
    for template in _FEATURE_TEMPLATES:
        sizes = [_ATTRIBUTE_CARDINALITIES[name] for name, _ in template]
        features.append(
            offset
            + np.ravel_multi_index(
                [observations[observation] for observation in template], sizes
            )
        )
        offset += math.prod(sizes)
    return np.array(features)


def _is_cue(cues: np.ndarray, *classes: str) -> np.ndarray:
    return np.array([name in classes for name in CUE_IDS]).take(cues)


def _classify_shapes(tokens: Words, kinds: np.ndarray) -> np.ndarray:
    kind_flags = np.bitwise_or.reduceat(kinds, tokens.borders)[::2] & ~np.uint8(_JOINER)
    shapes = np.full(len(kind_flags), LOWER, np.uint8)
    non_lowercase = np.flatnonzero(kind_flags != _SMALL)
    kind_flags = kind_flags[non_lowercase]
    starts = tokens.starts[non_lowercase]
    lengths = tokens.ends[non_lowercase] - starts
    shapes[non_lowercase] = np.select(
        [
            kind_flags == _DIGIT,
            kind_flags > _DIGIT,
            kind_flags == _CAPITAL,
            kinds[starts] == _CAPITAL,
        ],
        [
            np.where(lengths < 7, SHORT_NUMBER, LONG_NUMBER),
            np.where(lengths < 16, CODE, LONG_CODE),
            np.where(lengths == 1, INITIAL, CAPITALS),
            CAPITALISED,
        ],
        MIXED_CASE,
    )
    return shapes


def _classify_gaps(tokens: Words) -> np.ndarray:
    """Classify the separator preceding each token."""
    boundaries = np.concatenate([[0], tokens.borders])
    gaps = np.maximum.reduceat(_GAP_TABLE.take(tokens.codes, mode="clip"), boundaries)[
        :-1:2
    ]
    prev_codes = tokens.codes[tokens.starts - 1]
    is_apostrophe = (tokens.starts - boundaries[:-1:2] == 1) & (
        (prev_codes == ord("'")) | (prev_codes == ord("’"))
    )
    return np.where(is_apostrophe, np.uint8(APOSTROPHE), gaps)


def _build_skip_edges(word_keys: np.ndarray, is_cued: np.ndarray) -> Edges:
    """Connect each node to the closest preceding cued occurrence of its word, falling back to the first cued one.

    This keeps the edge count below the node count. Repeats of a word are not independent evidence, so the edge
    weights are normalised to sum to 1 for each cued occurrence.
    """
    nodes = np.flatnonzero(np.isin(word_keys, word_keys[is_cued]))
    nodes = nodes[np.argsort(word_keys[nodes], kind="stable")]
    _, run_offsets = expand_runs(run_lengths(word_keys[nodes]))
    cued = np.flatnonzero(is_cued[nodes])
    positions = np.arange(len(nodes))
    anchors = cued[
        np.maximum(
            np.searchsorted(cued, positions) - 1,
            np.searchsorted(cued, positions - run_offsets),
        )
    ]
    sources = nodes[anchors[anchors != positions]]
    targets = nodes[anchors != positions]
    return Edges(sources, targets, 1 / np.bincount(sources)[sources])
