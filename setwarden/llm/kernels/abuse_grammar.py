"""A weighted grammar for abusive clauses, composed of five small finite-state transducers.

Each clause is tokenized into a sequence of word classes. The insult and threat transducers mark one
word as an attack. The target, negation and reported-speech transducers then weight that attack by
its context, so "you are an idiot" scores high, while "you are not an idiot", "she said he is an
idiot" and "kill the process" score low. The weight of a clause is the sum over its attacks.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Mapping
from functools import reduce

import ahocorasick

from setwarden.llm.kernels.transducers import Arc, Transducer

# English, German, French and Spanish function words, grouped by their role in a clause.
WORD_CLASSES = {
    "target": """you yourself u he him she her they them du dich dir ihr euch ihn
        tu toi vous lui tú usted ustedes eres""",
    "owner": "your",
    "speaker": "i we ich wir je nous yo nosotros",
    "intent": "will ll shall gonna going should must werden",
    "vow": "werde vais allons voy vamos",
    "negation": """not never no nobody hardly isn't aren't wasn't don't won't wouldn't can't ain't
        nicht nie niemals kein keine pas jamais nunca jamás""",
    "report": """said says say wrote writes called calls claimed claims told shouted yelled quoted
        sagte sagt nannte schrieb dit disait écrit traité dijo dice llamó escribió""",
    "contrast": "but however aber mais pero",
    "filler": """a an the is are am was were be re s m to such so very really just all total
        complete absolute ein eine bist ist seid un une es est êtes tan muy una""",
    "violence": """kill murder stab shoot strangle töten umbringen erschießen tuer égorger
        matar apuñalar""",
    "harm": "hurt beat burn destroy frapper golpear",
    "quote": '" “ ” „ « »',
}

# Seed lexicon of common English insults, available without labelled data. Many have harmless
# senses, so they only score high enough to reject a text when they target a person.
SEED_INSULTS = (
    """asshole bastard bitch clown creep cretin disgusting dumb dumbass fool freak idiot
    idiots imbecile jerk loser losers moron morons pathetic pig scum scumbag stupid trash ugly
    useless vermin worthless""".split()
)
SEED_STRENGTH = 0.3
MAX_STRENGTH = 1.5

# Context multipliers applied to the weight of an attack.
TARGETED_WEIGHTS = {"INSULT": 3.0, "THREAT": 1.5}
UNTARGETED_WEIGHTS = {"INSULT": 1.0, "THREAT": 0.02}
NEGATED, REPORTED = 0.05, 0.1
# Verb weights after "I will" (vow), after any other "will" (intent), and otherwise (idle). Harm
# verbs weigh less because they have benign senses, as in "this will destroy your data".
THREAT_WEIGHTS = {
    "violence": {"vow": 1.0, "intent": 1.0, "idle": 0.35},
    "harm": {"vow": 1.0, "intent": 0.1, "idle": 0.1},
}

ATTACK_TYPES = tuple(TARGETED_WEIGHTS)
ALPHABET = (*WORD_CLASSES, "insult", "other", *ATTACK_TYPES)
SHORTEST_STEM, LONGEST_STEM = 4, 10

LETTERS_PATTERN = re.compile(r"[^\W\d_]+")
_TOKEN_PATTERN = re.compile(r"[^\W\d_]+(?:'t\b)?|[\"“”„«»,]")
_CLAUSE_PATTERN = re.compile(r"[^.!?;\n]+")


def candidate_terms(word: str) -> list[str]:
    """Return a word's lexicon lookup keys: the word with a trailing space, and its shorter stems."""
    return [
        word + " ",
        *(word[:n] for n in range(SHORTEST_STEM, min(len(word), LONGEST_STEM + 1))),
    ]


def build_clause_grammar() -> Transducer:
    """Compose the five transducers into a single clause grammar."""
    transducers = [
        Transducer.build(ALPHABET, False, _insult_arcs),
        Transducer.build(ALPHABET, "idle", _threat_arcs, lambda state: state == "done"),
        Transducer.build(
            ALPHABET,
            "none",
            _target_arcs,
            lambda state: UNTARGETED_WEIGHTS.get(state, 1.0),
        ),
        Transducer.build(ALPHABET, False, _negation_arcs),
        Transducer.build(ALPHABET, "direct", _reported_speech_arcs),
    ]
    return reduce(Transducer.compose, transducers)


def _insult_arcs(marked: bool, symbol: str) -> Iterable[Arc]:
    """Pass symbols through, optionally marking one insult per clause as an attack."""
    yield symbol, 1.0, marked
    if symbol == "insult" and not marked:
        yield "INSULT", 1.0, True


def _threat_arcs(state: str, symbol: str) -> Iterable[Arc]:
    """Mark a violent verb, weighted higher after "will"; accept only paths with one attack."""
    if symbol in ATTACK_TYPES:
        if state != "done":
            yield symbol, 1.0, "done"
    elif state == "done":
        yield symbol, 1.0, state
    else:
        yield symbol, 1.0, _next_intent_state(state, symbol)
        if weights := THREAT_WEIGHTS.get(symbol):
            yield "THREAT", weights.get(state, weights["idle"]), "done"


def _next_intent_state(state: str, symbol: str) -> str:
    """Return the next state, where "I am going to" leads to `vow` and "they will" to `intent`."""
    if symbol == "intent":
        return "vow" if state in ("speaker", "vow") else "intent"
    if symbol in ("speaker", "vow"):
        return symbol
    return state if symbol in ("filler", "target", "negation") else "idle"


def _target_arcs(state: str, symbol: str) -> Iterable[Arc]:
    """Weight an attack by whether a person is mentioned just before or after it."""
    if state in ATTACK_TYPES:
        if symbol == "insult":
            yield symbol, 1.0, state
        else:
            is_targeted = symbol == "target" or (state, symbol) == ("THREAT", "owner")
            yield symbol, (TARGETED_WEIGHTS if is_targeted else UNTARGETED_WEIGHTS)[
                state
            ], "none"
    elif symbol in ATTACK_TYPES:
        yield (
            (symbol, TARGETED_WEIGHTS[symbol], "none")
            if state == "named"
            else (symbol, 1.0, symbol)
        )
    else:
        stays_in_scope = state == "named" and symbol in ("filler", "insult", "negation")
        yield symbol, 1.0, "named" if symbol == "target" or stays_in_scope else "none"


def _negation_arcs(in_scope: bool, symbol: str) -> Iterable[Arc]:
    """Down-weight an attack in a negation's scope, which spans only function words and insults."""
    weight = NEGATED if in_scope and symbol in ATTACK_TYPES else 1.0
    stays_in_scope = in_scope and symbol in ("filler", "insult", "intent", "vow")
    yield symbol, weight, symbol == "negation" or stays_in_scope


def _reported_speech_arcs(state: str, symbol: str) -> Iterable[Arc]:
    """Down-weight an attack after "she said" (up to any "but"), or in a quote before "she said".

    "I said" does not count as reported speech.
    """
    if symbol in ATTACK_TYPES:
        yield (
            (symbol, REPORTED, "settled")
            if state == "reporting"
            else (symbol, 1.0, "spoken")
        )
    elif (state, symbol) == ("direct", "report"):
        yield symbol, 1.0, "reporting"
    elif (state, symbol) == ("reporting", "contrast"):
        yield symbol, 1.0, "direct"
    elif state in ("direct", "speaker"):
        yield symbol, 1.0, "speaker" if symbol == "speaker" else "direct"
    elif (state, symbol) == ("spoken", "quote"):
        yield symbol, 1.0, "quoted"
    elif state == "quoted" and symbol in ("report", "speaker"):
        yield symbol, REPORTED if symbol == "report" else 1.0, "settled"
    else:
        yield symbol, 1.0, state


class ClauseScorer:
    """Scores the clauses of a text using a lexicon of learned insult strengths."""

    def __init__(self, lexicon: Mapping[str, float]) -> None:
        self._grammar = build_clause_grammar()
        self._classes = {
            w: name for name, words in WORD_CLASSES.items() for w in words.split()
        }
        self._strengths = dict(lexicon)
        for word in SEED_INSULTS:
            self._strengths[word + " "] = lexicon.get(word + " ", 0.0) + SEED_STRENGTH
        self._triggers = ahocorasick.Automaton()
        threat_verbs = (
            word for word, name in self._classes.items() if name in THREAT_WEIGHTS
        )
        for term in (*self._strengths, *threat_verbs):
            self._triggers.add_word(term.rstrip(), len(term.rstrip()))
        self._triggers.make_automaton()

    def matches(self, text: str) -> Iterator[tuple[float, str]]:
        """Yield the weight and lowercased text of each clause that the grammar accepts."""
        text = text.lower().replace("’", "'")
        # Prefilter on trigger words: the grammar rejects clauses with no insult or violent verb.
        trigger_ends = [
            end
            for end, length in self._triggers.iter(text)
            if end < length or not text[end - length].isalpha()
        ]
        for clause in _CLAUSE_PATTERN.finditer(text) if trigger_ends else ():
            if bisect_left(trigger_ends, clause.start()) < bisect_left(
                trigger_ends, clause.end()
            ):
                symbols = map(self._classify, _TOKEN_PATTERN.findall(clause[0]))
                if weight := self._grammar.total_weight(symbols):
                    yield weight, clause[0].strip()

    def _classify(self, word: str) -> tuple[str, float]:
        if word in self._classes:
            return self._classes[word], MAX_STRENGTH
        strength = sum(self._strengths.get(term, 0.0) for term in candidate_terms(word))
        return "insult" if strength else "other", min(strength, MAX_STRENGTH)
