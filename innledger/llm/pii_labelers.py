"""PII candidate extraction and labeling functions. Each labeler votes 1 (PII), -1 (not PII) or 0 (abstain)."""

import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

from innledger.llm.pii_kinds import NON_PII_CUES, PiiKind

_CONTEXT_CHARACTERS = 48
_CONTEXT_WORDS = 3


class Candidate(NamedTuple):
    """A candidate PII span with its code point offsets, text, validation result and surrounding context."""

    kind: PiiKind
    start: int
    end: int
    text: str
    checks_out: bool
    words_before: list[str]
    sign_before: str
    sign_after: str

    @property
    def is_certain(self) -> bool:
        return self.kind.certain and self.checks_out


def find_candidates(text: str, kinds: Sequence[PiiKind]) -> Iterator[Candidate]:
    """Yield each kind's leftmost non-overlapping matches. Substrings of an invalid match are not retried."""
    trigger_matches = {
        trigger: re.search(trigger, text)
        for trigger in {kind.trigger for kind in kinds}
    }
    for kind in kinds:
        if not trigger_matches[kind.trigger]:
            continue
        pattern = re.compile(kind.pattern)
        group = pattern.groupindex.get("span", 0)
        for match in pattern.finditer(text):
            if match[group] is None:
                continue
            is_valid = kind.check(match[group]) if kind.check else True
            if is_valid is not None:
                start, end = match.span(group)
                left_context = text[max(start - _CONTEXT_CHARACTERS, 0) : start]
                words = _tokenise(left_context)[-_CONTEXT_WORDS:]
                yield Candidate(
                    kind,
                    start,
                    end,
                    match[group],
                    is_valid,
                    words,
                    left_context[-1:],
                    text[end : end + 1],
                )


def _tokenise(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def _vote_on_format(span: Candidate) -> int:
    return (
        0
        if not span.kind.form
        else 1 if re.fullmatch(span.kind.form, span.text) else -1
    )


def _vote_on_check_digits(span: Candidate) -> int:
    return 0 if not span.kind.check else 1 if span.checks_out else -1


def _vote_on_prefix(span: Candidate) -> int:
    return int(span.text.startswith(span.kind.starts))


def _vote_on_suffix(span: Candidate) -> int:
    return int(not span.kind.ends.isdisjoint(_tokenise(span.text)[-1:]))


def _vote_on_pii_cue(span: Candidate) -> int:
    return int(not span.kind.cues.isdisjoint(span.words_before))


def _vote_on_non_pii_cue(span: Candidate) -> int:
    return -int(not NON_PII_CUES.isdisjoint(span.words_before))


class Labeler(NamedTuple):
    """A named labeling function. ``trust`` is its prior reliability, assumed before fitting on a corpus."""

    name: str
    vote: Callable[[Candidate], int]
    trust: float


LABELERS = (
    Labeler("regex_form", _vote_on_format, 0.7),
    Labeler("regex_check_digits", _vote_on_check_digits, 0.95),
    Labeler("gazetteer_start", _vote_on_prefix, 0.8),
    Labeler("gazetteer_end", _vote_on_suffix, 0.85),
    Labeler("context_cue", _vote_on_pii_cue, 0.9),
    Labeler("context_harmless", _vote_on_non_pii_cue, 0.95),
)


def apply_labelers(span: Candidate) -> list[int]:
    return [labeler.vote(span) for labeler in LABELERS]
