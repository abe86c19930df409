"""Quality filtering by weak supervision.

Each rule votes that a document is good, votes that it is bad, or abstains. No labels are needed: how far a rule
can be trusted is estimated by expectation-maximisation from how the rules agree over the whole corpus (Dawid and
Skene 1979; Ratner et al. 2016). A document is judged by its posterior probability of being good, so one failed
rule does not condemn it. Texts are read once, by built-in functions only.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.functions import sql
from matchform.llm.documents import join_document_results, document_key
from matchform.llm.expressions import has_word, split_lines, split_words
from matchform.llm.staging import stage

GOOD, ABSTAIN, BAD = 1, 0, -1

# The most common function words of each language.
STOP_WORDS = {
    "en": "the of and to a in is that it was for on are as with be by at this from",
    "de": "der die das und in den von zu mit ist des sich nicht auf für im dem ein eine",
    "es": "de la que el en y a los se del las un por con no una su para es al",
    "fr": "de la le et les des en un du une que est pour qui dans par pas au sur avec",
}

MIN_WORDS = 50
REPEAT_WINDOW = 3

# There are three to the power of this many patterns of votes, and their counts are all that the fit collects.
MAX_RULES = 12

# Before it has seen any document, the model believes this of each rule and of the corpus, as firmly as if it had
# seen ``PRIOR_DOCUMENTS`` of them.
PRIOR_ACCURACY = 0.8
PRIOR_PSEUDOCOUNT = 0.7
PRIOR_DOCUMENTS = 20

# Keeps a single rule, or a spotless corpus, from overruling all other votes.
MAX_PROBABILITY = 0.98

MAX_ITERATIONS = 200
TOLERANCE = 1e-9

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class QualityRule(NamedTuple):
    """SQL conditions over the columns of ``measure``. A rule abstains where neither holds."""

    name: str
    bad: str = "false"
    good: str = "false"

    def vote(self) -> str:
        """The rule's vote as an expression."""
        opinion = f"CASE WHEN {self.bad} THEN {BAD} WHEN {self.good} THEN {GOOD} ELSE {ABSTAIN} END"
        return f"if(n_words > 0, {opinion}, {ABSTAIN})"


QUALITY_RULES = (
    QualityRule("symbols", bad="n_symbols > 0.1 * n_words"),
    QualityRule(
        "letters",
        bad="n_letters < 0.8 * word_chars",
        good="n_letters >= 0.92 * word_chars",
    ),
    QualityRule("capitals", bad="n_capitals > 0.3 * n_letters"),
    QualityRule("exclamations", bad="n_exclamations > 0.2 * n_words"),
    QualityRule("words_without_letters", bad="n_letterless_words > 0.2 * n_words"),
    QualityRule(
        "word_length", bad="word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"
    ),
    QualityRule(
        "stop_words",
        bad="n_stop_words < 0.05 * n_words",
        good="n_stop_words >= 0.15 * n_words",
    ),
    QualityRule("duplicate_lines", bad="n_dup_lines > 0.3 * n_lines"),
    QualityRule("repeated_phrases", bad="n_repeat_words > 0.4 * n_words"),
    QualityRule(
        "sentences",
        bad="150 * n_sentences < n_words",
        good="n_words BETWEEN 3 * n_sentences AND 50 * n_sentences",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The share of good documents and, for each rule, how often its votes are right."""

    good_share: float
    accuracies: tuple[float, ...]

    @classmethod
    def fit(cls, patterns: Mapping[tuple[int, ...], int], n_rules: int) -> "LabelModel":
        """Estimate the model from the number of documents with each pattern of votes."""
        patterns = dict(sorted(patterns.items()))
        model = cls(PRIOR_PSEUDOCOUNT, (PRIOR_ACCURACY,) * n_rules)
        for _ in range(MAX_ITERATIONS):
            before, model = model, model._improved(patterns)
            if (
                math.dist(
                    (before.good_share, *before.accuracies),
                    (model.good_share, *model.accuracies),
                )
                < TOLERANCE
            ):
                break
        return model

    def probability(self, votes: Sequence[int]) -> float:
        """The posterior probability that a document with these votes is good."""
        evidence = sum(
            vote * _log_odds(accuracy) for vote, accuracy in zip(votes, self.accuracies)
        )
        return 1 / (1 + math.exp(-_log_odds(self.good_share) - evidence))

    def probability_of(self, votes: Sequence[str]) -> str:
        """The same as an expression, given an expression for each vote."""
        terms = [
            f"{vote} * {sql.double(_log_odds(accuracy))}"
            for vote, accuracy in zip(votes, self.accuracies)
        ]
        return f"1 / (1 + exp(-({' + '.join([sql.double(_log_odds(self.good_share)), *terms])})))"

    def _improved(self, patterns: Mapping[tuple[int, ...], int]) -> "LabelModel":
        n_good = {votes: n * self.probability(votes) for votes, n in patterns.items()}
        accuracies = []
        for rule in range(len(self.accuracies)):
            voted = [votes for votes in patterns if votes[rule] != ABSTAIN]
            n_right = sum(
                (
                    n_good[votes]
                    if votes[rule] == GOOD
                    else patterns[votes] - n_good[votes]
                )
                for votes in voted
            )
            # A rule that does worse than a coin is ignored rather than read backwards.
            accuracies.append(
                max(
                    0.5,
                    _estimate_smoothed_probability(
                        n_right, sum(patterns[votes] for votes in voted), PRIOR_ACCURACY
                    ),
                )
            )
        return LabelModel(
            _estimate_smoothed_probability(
                sum(n_good.values()), sum(patterns.values()), PRIOR_PSEUDOCOUNT
            ),
            tuple(accuracies),
        )


def _estimate_smoothed_probability(
    successes: float, trials: float, prior: float
) -> float:
    share = (successes + prior * PRIOR_DOCUMENTS) / (trials + PRIOR_DOCUMENTS)
    return min(max(share, 1 - MAX_PROBABILITY), MAX_PROBABILITY)


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    min_probability: float = 0.5,
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add the ``COUNTS``, each rule's vote under ``votes``, ``quality_probability``, ``base_failed`` and ``kept``.

    ``base_failed`` marks a text that is too short or too repetitive to be of use whatever the rules say. Any other
    is kept if its probability is at least ``min_probability``, so a tie keeps it.

    A null, empty or blank text has no words: all rules abstain and it fails the base test. A text of any length is
    measured whole. Rows equal in id and text get the same result and count once in the fit; the id may be null.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"Give between 1 and {MAX_RULES} rules")
    votes = sql.struct({rule.name: rule.vote() for rule in rules})
    ballots = stage(
        compute_quality_metrics(docs)
        .selectExpr("key", *COUNT_COLUMNS, f"{votes} AS votes")
        .distinct()
    )
    patterns = {
        tuple(pattern): n for pattern, n in ballots.groupBy("votes").count().collect()
    }
    model = LabelModel.fit(patterns, len(rules))
    verdicts = ballots.selectExpr(
        "*",
        f"{model.probability_of([f'votes.{sql.quoted(rule.name)}' for rule in rules])} AS quality_probability",
        f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeat_percent} * n_words AS base_failed",
    ).withColumn(
        "kept",
        ~F.col("base_failed") & (F.col("quality_probability") >= min_probability),
    )
    return join_document_results(docs, verdicts)


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Each row's ``key`` and the counts that rules can refer to.

    ``n_dup_lines`` counts the lines with a word that equal an earlier line, and ``n_repeat_words`` the words inside
    a run of three that the text has more than once.
    """
    texts = docs.select(
        document_key().alias("key"), F.expr("coalesce(text, '') AS text")
    )
    parts = texts.selectExpr(
        "*",
        f"{split_words('text')} AS words",
        f"filter({split_lines('text')}, line -> {has_word('line')}) AS lines",
        # Little of a text is left without its plain letters, so the counts of rarer characters are cheap.
        r"regexp_replace(text, r'[a-z\s]+', '') AS marked",
    )
    word_chars = "length(concat_ws('', words))"
    stop_words = ", ".join(
        map(sql.text, sorted(set(" ".join(STOP_WORDS.values()).split())))
    )
    counts = {
        "n_words": "size(words)",
        "word_chars": word_chars,
        "n_symbols": "regexp_count(marked, '[#*$%&|<>]')",
        "n_letters": rf"{word_chars} - regexp_count(marked, r'[^\pL\pM]')",
        "n_capitals": r"regexp_count(marked, r'\p{Lu}')",
        "n_exclamations": "regexp_count(marked, '!')",
        "n_letterless_words": r"regexp_count(' ' || text, r'\s[^\s\pL]++(?!\S)')",
        "n_stop_words": f"size(filter(words, word -> word IN ({stop_words})))",
        "n_sentences": r"regexp_count(text, r'[.?!](?<![.?!]{2})(?=\s++\pL|\s*+\z)')",
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": (
            f"aggregate(transform(repeats, (place, i) -> least({REPEAT_WINDOW}, place - get(repeats, i - 1))),"
            " 0, (total, newly_covered) -> total + newly_covered)"
        ),
    }
    return _with_repeated_window_positions(parts).selectExpr(
        "key", *(f"bigint({count}) AS {name}" for name, count in counts.items())
    )


def _with_repeated_window_positions(parts: DataFrame) -> DataFrame:
    """Add ``repeats``, the sorted places in ``words`` at which a window begins that occurs more than once.

    Windows are sorted as numbers, a hash above a place. Only those whose hashes meet are compared as strings.
    """

    def window(place: str) -> str:
        return ", ".join(
            f"words[{place} + {distance}]" for distance in range(REPEAT_WINDOW)
        )

    def with_equal_neighbour(items: str, part: str) -> str:
        this, before, after = (
            part.format(item)
            for item in ("item", f"get({items}, i - 1)", f"get({items}, i + 1)")
        )
        return f"filter({items}, (item, i) -> {this} = {before} OR {this} = {after})"

    slots = f"array_repeat(0, size(words) - {REPEAT_WINDOW - 1})"
    hashed = f"transform({slots}, (slot, place) -> shiftleft(xxhash64({window('place')}), 32) | place)"
    suspects = f"transform({with_equal_neighbour('hashed', 'shiftright({}, 32)')}, item -> int(item & {2**32 - 1}))"
    spelled = f"transform({suspects}, place -> struct(concat_ws(' ', {window('place')}) AS phrase, place AS place))"
    repeats = (
        f"transform({with_equal_neighbour('spelled', '{}.phrase')}, item -> item.place)"
    )
    for name, items in {
        "hashed": hashed,
        "spelled": spelled,
        "repeats": repeats,
    }.items():
        parts = parts.withColumn(name, F.sort_array(F.expr(items)))
    return parts
