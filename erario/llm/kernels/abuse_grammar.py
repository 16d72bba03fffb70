"""A weighted grammar for scoring abusive clauses, composed of five transducers.

A lexicon maps each word to a symbol. Each path through the grammar matches one insult or threat in a clause, and the
surrounding words scale its weight. The weight of a clause is the sum over its matches.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import lru_cache, reduce

import numpy as np

from erario.llm.kernels.batches import isin_sorted
from erario.llm.kernels.transducers import Arc, Automaton, Transducer
from erario.llm.kernels.words import Words, concat_with_padding

(
    PLAIN,
    INSULT,
    MILD,
    HARM,
    INTENT,
    TARGET,
    SPEAKER,
    NEGATOR,
    REPORT,
    PIVOT,
    INSULT_MATCH,
    THREAT_MATCH,
) = range(12)
_MATCH_SYMBOLS = (INSULT_MATCH, THREAT_MATCH)

# Common English words for each symbol. Words are split on apostrophes, so "ll" and "t" match "I'll" and "isn't".
SEED_WORDS = {
    INSULT: "asshole bastard bitch cretin dumbass idiot idiots imbecile loser losers moron morons scum scumbag",
    MILD: "clown disgusting dumb filthy fool garbage jerk pathetic stupid trash ugly useless vermin worthless",
    HARM: "beat burn choke destroy hurt kill murder punch shoot stab strangle",
    INTENT: "going gonna ll shall wanna will",
    TARGET: "he her him she them they u you your yourself yourselves",
    SPEAKER: "i we",
    NEGATOR: "cannot hardly neither never no nobody nor not t",
    REPORT: "according alleged called claimed claims quoted reported said says shouted told writes wrote",
    PIVOT: "although but however whereas",
}
# Prefix length in bytes used to match inflected forms of an insult.
STEM_BYTES = 5

# Number of words for which a target, intent or negation stays in scope.
_CONTEXT_WINDOW = 3
_CLAUSE_DELIMITER_TABLE = bytes(code in b".!?;\n" for code in range(256))
_FILTER_BITS = 20


def _insult_arcs(matched: bool, symbol: int) -> Iterable[Arc]:
    """Optionally match one insult. Words that also have benign uses get a lower weight."""
    yield symbol, matched, 1.0
    if not matched and symbol in (INSULT, MILD):
        yield INSULT_MATCH, True, 1.0 if symbol == INSULT else 0.5


def _threat_arcs(state: tuple[bool, int], symbol: int) -> Iterable[Arc]:
    """Optionally match a violent verb instead of an insult, with a higher weight after an intent word."""
    matched, intent_window = state
    if symbol == INSULT_MATCH:
        if not matched:
            yield symbol, (True, 0), 1.0
        return
    yield symbol, (
        matched,
        0 if matched else _update_context_window(intent_window, symbol == INTENT),
    ), 1.0
    if not matched and symbol == HARM:
        yield THREAT_MATCH, (True, 0), 2.0 if intent_window else 0.75


def _target_arcs(state: tuple[int, int | None], symbol: int) -> Iterable[Arc]:
    """Double the weight of a match that targets a person. A threat requires a target after the verb."""
    reach, pending_match = state
    if pending_match is not None:
        if symbol == TARGET:
            yield symbol, (0, None), 2.0
        elif reach > 1:
            yield symbol, (reach - 1, pending_match), 1.0
        else:
            yield symbol, (0, None), _untargeted_weight(state)
    elif symbol == INSULT_MATCH and reach:
        yield symbol, (0, None), 2.0
    elif symbol in _MATCH_SYMBOLS:
        yield symbol, (_CONTEXT_WINDOW - 1, symbol), 1.0
    else:
        yield symbol, (
            _CONTEXT_WINDOW + 1 if symbol == TARGET else max(reach - 1, 0),
            None,
        ), 1.0


def _untargeted_weight(state: tuple[int, int | None]) -> float:
    return 0.0 if state[1] == THREAT_MATCH else 1.0


def _negation_arcs(reach: int, symbol: int) -> Iterable[Arc]:
    """Heavily downweight a match that closely follows a negation."""
    yield symbol, _update_context_window(reach, symbol == NEGATOR), (
        0.1 if reach and symbol in _MATCH_SYMBOLS else 1.0
    )


def _reported_speech_arcs(voice: str, symbol: int) -> Iterable[Arc]:
    """Downweight matches after a reporting verb, unless the verb is in the first person."""
    if voice == "reported":
        yield symbol, voice, 0.15 if symbol in _MATCH_SYMBOLS else 1.0
    elif symbol == REPORT and voice != "first person":
        yield symbol, "reported", 1.0
    else:
        yield symbol, "first person" if symbol == SPEAKER else "direct", 1.0


def _update_context_window(reach: int, reset: bool) -> int:
    return _CONTEXT_WINDOW if reset else max(reach - 1, 0)


def build_clause_automaton() -> Automaton:
    """Compose the five transducers and compile them into an automaton."""
    cascade = [
        Transducer(False, _insult_arcs),
        Transducer((False, 0), _threat_arcs, final=lambda state: float(state[0])),
        Transducer((0, None), _target_arcs, final=_untargeted_weight),
        Transducer(0, _negation_arcs),
        Transducer("direct", _reported_speech_arcs),
    ]
    return reduce(Transducer.then, cascade).compile(n_symbols=INSULT_MATCH)


def build_hashed_lexicon(words_by_symbol: Mapping[int, str]) -> dict[int, int]:
    """Build a mapping from word hash to symbol."""
    hashes_by_symbol = Words.folded(
        [words.encode() for words in words_by_symbol.values()]
    ).hashes_by_text()
    return {
        key: symbol
        for symbol, hashes in zip(words_by_symbol, hashes_by_symbol)
        for key in hashes.tolist()
    }


class ClauseScorer:
    """Scores texts with the grammar, looking up symbols by hash in ``words`` and falling back to ``stems``."""

    def __init__(
        self, automaton: Automaton, words: Mapping[int, int], stems: Mapping[int, int]
    ) -> None:
        self._clause_weight = lru_cache(2**14)(automaton.weight)
        self._words = _SymbolTable(words)
        self._stems = _SymbolTable(stems) if stems else None

    def evidence(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the total clause weight and the word count of each text."""
        words = Words.folded(texts)
        symbols = np.full(len(words.starts), PLAIN, np.uint8)
        if self._stems:
            self._stems.assign(words.hashes(STEM_BYTES), symbols)
        self._words.assign(words.hashes(), symbols)

        delims = np.flatnonzero(
            np.frombuffer(
                concat_with_padding(texts).translate(_CLAUSE_DELIMITER_TABLE), bool
            )
        )
        bounds = np.unique(
            np.concatenate(
                [
                    [0],
                    words.starts.searchsorted(delims),
                    np.flatnonzero(symbols == PIVOT),
                ]
            )
        )
        # Only score clauses with an insult or violent verb; the grammar accepts no others.
        candidates = np.unique(
            bounds.searchsorted(
                np.flatnonzero(np.isin(symbols, [INSULT, MILD, HARM])), "right"
            )
        )
        starts = bounds[candidates - 1]
        stops = bounds[candidates]
        weights = [
            self._clause_weight(_prune_clause(symbols[start:stop]))
            for start, stop in zip(starts, stops)
        ]
        totals = np.bincount(
            words.bounds.searchsorted(starts, "right") - 1, weights, len(texts)
        )
        return totals.astype(float), words.counts


class _SymbolTable:
    def __init__(self, symbols: Mapping[int, int]) -> None:
        self._keys = np.array(sorted(symbols), np.uint64)
        self._symbols = np.array([symbols[key] for key in sorted(symbols)], np.uint8)
        # Prefilter on the high bits of the hash so that most words skip the binary search.
        self._filter = np.zeros(2**_FILTER_BITS, bool)
        self._filter[self._keys >> 64 - _FILTER_BITS] = True

    def assign(self, hashes: np.ndarray, symbols: np.ndarray) -> None:
        candidates = np.flatnonzero(
            self._filter[(hashes >> 64 - _FILTER_BITS).view(np.int64)]
        )
        hits = candidates[isin_sorted(hashes[candidates], self._keys)]
        symbols[hits] = self._symbols[self._keys.searchsorted(hashes[hits])]


def _prune_clause(clause: np.ndarray) -> bytes:
    """Drop ``PLAIN`` symbols outside every context window, since they do not affect the weight."""
    in_context = np.convolve(clause != PLAIN, np.ones(_CONTEXT_WINDOW + 2, bool))[
        : len(clause)
    ]
    return clause[in_context].tobytes()
