"""Annotated training data for the default PII tagger. All names, secrets and numbers are synthetic.

Each text introduces a few entities with a cue and mentions them again without one. Hard negatives with the same
word shapes repeat just as often, so only the skip edges can distinguish repeated entities from repeated negatives.
"""

import random
import re
import string

from orgweave.llm.personal_data.patterns import Span
from orgweave.llm.personal_data.skip_chain import CUE_WORDS

# Placeholders: "[class]" is a cue word of that class, "~" is filler text and "{}" is the entity.
INTRODUCTION_TEMPLATES = {
    "name": (
        "~ [title]. {} ~.",
        "[title] {} ~.",
        "[greeting] {}, ~.",
        "~. [greeting], {}\n",
        "[role]: {}\n",
        "~ name is {}.",
        "~, {} [speech] ~.",
        "~ [role] {} ~.",
        "[greeting] [title]. {}, ~.",
    ),
    "secret": (
        '~ [secret] = "{}" ~.',
        "[secret]: {}\n",
        "~ [secret]={} ~.",
        "~ [secret] is {}.",
        "~ [secret] {} ~.",
    ),
    "username": (
        "[account]: {}\n",
        "~ [account]={} ~.",
        "~ @{} ~.",
        "~ [account] {} ~.",
        "~ [account] is {}.",
    ),
    "id": (
        "[number]: {}\n",
        "~ [number] {} ~.",
        "~ [number] number {} ~.",
        "~ [number] is {}.",
    ),
    "address": ("~ {}, ~.", "~ {}.", "~: {}\n"),
}
MENTION_TEMPLATES = (
    "{} ~.",
    "~ {} ~.",
    "~, {} ~.",
    "~ {}.",
    "~ {}'s ~.",
    "\n{} ~.",
    "~ ({}) ~.",
    "~ [function word] {} ~.",
)
# Cue words in non-PII contexts; "{}" is a capitalised word that is not a name.
NEGATIVE_TEMPLATES = (
    "~ [role]. {} ~.",
    "~ [greeting]. {} ~.",
    "~ [secret]. {} ~.",
    "~ [account], {} ~.",
    "~ [secret] ~.",
    "~ [account] ~.",
    "~ [secret] is ~.",
    "~ [account] was ~.",
    "~ [number] ~.",
    "~ is {} ~.",
    "~ [street] ~.",
    "[function word] [speech] ~.",
    "~ [title] ~.",
    "~ [number], {} 2.0 ~.",
    "~ [number]. {} ~.",
    "~ The {} [speech] ~.",
)
# Here "{}" is an ordinary lowercase word that happens to follow a cue.
PLAIN_NEGATIVE_TEMPLATES = (
    "~ [secret] {} ~.",
    "~ [account] {} ~.",
    "~ [secret] is {} ~.",
    "~ [account] was {} ~.",
)
# Cues do not apply across these separators.
SENTENCE_SEPARATORS = ("! ", "? ", " | ", "; ")

_PLACEHOLDER_PATTERN = re.compile(r"(\[[a-z ]+\]|~|\{\})")


def generate_synthetic_examples(
    num_examples: int = 400, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate synthetic texts annotated with their PII spans."""
    generator = _ExampleGenerator(random.Random(seed))
    return [generator.annotated_text() for _ in range(num_examples)]


class _ExampleGenerator:
    def __init__(self, rng: random.Random):
        self._chance = rng

    def annotated_text(self) -> tuple[str, list[Span]]:
        choice = self._chance.choice
        kinds = (
            "name",
            choice(list(INTRODUCTION_TEMPLATES)),
            choice(list(INTRODUCTION_TEMPLATES)),
        )
        sentences = [(*self._introduce(kind), kind) for kind in kinds] + [
            (*self._decoy(), None) for _ in range(6)
        ]
        sentences.append((choice(PLAIN_NEGATIVE_TEMPLATES), self._word(), None))
        for _, entity, kind in sentences.copy():
            words = entity.split()
            if kind != "address":
                variants = [entity, words[0], words[-1], words[-1].upper()]
                sentences += [
                    (choice(MENTION_TEMPLATES), choice(variants), kind)
                    for _ in range(choice((0, 1, 2, 4)))
                ]
            if kind in ("name", "address"):
                # A lowercased part of a name is not PII: compare "Dr. Brown" with "a brown coat".
                sentences += [
                    (choice(MENTION_TEMPLATES), choice(words[-2:]).lower(), None)
                    for _ in range(choice((0, 1)))
                ]
        self._chance.shuffle(sentences)

        text, spans = "", []
        for template, entity, kind in sentences:
            for segment in _PLACEHOLDER_PATTERN.split(template):
                if segment == "{}" and kind:
                    spans.append((kind, len(text), len(text) + len(entity)))
                text += (
                    entity
                    if segment == "{}"
                    else self._fill(
                        segment, starts_sentence=text[-2:] in ("", ". ", "\n ")
                    )
                )
            text += " "
        return text, spans

    def _introduce(self, kind: str) -> tuple[str, str]:
        choice = self._chance.choice
        template = self._chance.choice(INTRODUCTION_TEMPLATES[kind])
        # A plain word is labelled as a secret or username only in an assignment or an @-mention.
        plain_words = [self._word()] if re.search("[:=@]", template) else []
        if kind == "name":
            surname = choice([self._word().title()] * 8 + [f"O'{self._word().title()}"])
            first_name = self._word().title()
            if self._chance.random() < 0.25:
                return (
                    choice(MENTION_TEMPLATES),
                    f"{choice(CUE_WORDS['given name'].split()).title()} {surname}",
                )
            first_name = choice(
                [
                    first_name,
                    first_name,
                    choice(CUE_WORDS["given name"].split()).title(),
                ]
            )
            initials = choice(
                [
                    f"{first_name} {surname[0]}.",
                    f"{first_name[0]}.",
                    f"{first_name[0]}. {surname[0]}.",
                ]
            )
            return template, choice(
                [
                    surname,
                    f"{first_name} {surname}",
                    f"{first_name} {surname}",
                    f"{initials} {surname}",
                ]
            )
        if kind == "secret":
            return template, choice(
                [self._code(8), self._code(32), self._code(40).upper(), *plain_words]
            )
        if kind == "username":
            return template, choice(
                [
                    f"{self._word()}{self._digits(2)}",
                    f"{self._word()}_{self._digits(1)}",
                    *plain_words,
                ]
            )
        if kind == "id":
            return template, choice(["", "XY", f"{self._digits(3)}-"]) + self._digits(
                choice((7, 9, 20))
            )
        return (
            template,
            f"{self._digits(2)} {self._word().title()} {choice(CUE_WORDS['street'].split()).title()}",
        )

    def _decoy(self) -> tuple[str, str]:
        choice = self._chance.choice
        if self._chance.random() < 0.5:
            return choice(NEGATIVE_TEMPLATES), self._word().title()
        cue = choice(["title", "greeting", "role", "secret", "account", "number"])
        sep = choice(SENTENCE_SEPARATORS)
        words = " ".join(self._word() for _ in range(choice((1, 1, 2, 4)))).title()
        variants = [
            words,
            words,
            words.upper(),
            words[0],
            f"{self._digits(2)} {words}",
            f"e{words}",
        ]
        negative = choice([*variants, self._digits(9), self._code(6), self._code(32)])
        return (
            choice(
                [
                    f"~ [{cue}]{sep}{{}} ~.",
                    f"~ [{cue}]{sep}{{}} ~.",
                    f"~ {{}}{sep}[speech] ~.",
                ]
            ),
            negative,
        )

    def _fill(self, segment: str, starts_sentence: bool) -> str:
        if segment == "~":
            words = " ".join(self._word() for _ in range(self._chance.randint(1, 3)))
            return words.capitalize() if starts_sentence else words
        if _PLACEHOLDER_PATTERN.fullmatch(segment):
            cue = self._chance.choice(CUE_WORDS[segment[1:-1]].split())
            return (
                cue.title()
                if starts_sentence
                else self._chance.choice([cue, cue, cue.title(), cue.upper()])
            )
        return segment

    def _word(self) -> str:
        return "".join(self._chance.choices(string.ascii_lowercase, k=6))

    def _digits(self, count: int) -> str:
        return "".join(self._chance.choices(string.digits, k=count))

    def _code(self, length: int) -> str:
        return (
            "".join(
                self._chance.choices(string.ascii_letters + string.digits, k=length - 2)
            )
            + "x7"
        )
