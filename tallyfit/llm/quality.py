"""Quality filtering by the distance between document and per-language reference distributions.

Two histograms are compared by Jensen-Shannon distance: character classes, and the language's most
common words. The references are fitted over the whole corpus in one pass; scoring is a second
pass without a shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit

from tallyfit.llm import batches
from tallyfit.llm import text_profile as profile
from tallyfit.llm.corpus import (
    extend_schema,
    checkpoint_with_cleanup,
    select_texts,
    unpack_carried_columns,
)
from tallyfit.llm.text_profile import CharClass
from tallyfit.runtime import collect_bounded, create_local_frame

# More distinct language labels than this indicates bad input and raises an error.
MAX_LANGUAGES = 10_000
# Character class shares are quantized into this many steps so exact medians can be computed.
_SHARE_STEPS = 2000
# A common word needs a frequency of at least 1 in N, which bounds the words collected to the driver.
_COMMON_ONE_IN = 1000
_COUNT_BUFFER_ROWS = 500_000
_COUNT_KEYS = ["lang", "word", "kind", "step"]
_SCORE_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, character_distance double, word_distance double"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to be kept.

    The base rules require at least ``min_words`` words, with at most ``max_repeat_percent`` of
    them in repeated trigrams. The distance limits apply to very long documents, and are relaxed
    for shorter ones by ``noise_allowance`` times the divergence expected from sampling noise.

    A language gets a reference if at least ``min_documents`` of its documents pass the base rules.
    Its ``common_words`` are the most frequent among the words of up to ``common_word_length``
    characters that account for at least 0.1% of its words.

    A reference whose share of lowercase or caseless letters is below ``min_letter_share`` was
    fitted on junk and is never used. One whose common words cover less than ``min_common_share``
    of its text would match any gibberish, so it is only used for its own language. Of the rest,
    the ``stand_ins`` largest serve as fallbacks for every document, since labels may be wrong.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_character_distance: float = 0.3
    max_word_distance: float = 0.3
    noise_allowance: float = 1.0
    common_words: int = 32
    common_word_length: int = 6
    min_documents: int = 5
    min_letter_share: float = 0.5
    min_common_share: float = 0.1
    stand_ins: int = 64

    def base_failed(
        self, n_words: np.ndarray, n_repeat_words: np.ndarray
    ) -> np.ndarray:
        too_repetitive = 100 * n_repeat_words > self.max_repeat_percent * n_words
        return (n_words < self.min_words) | too_repetitive


@dataclass(frozen=True)
class LanguageReference:
    """A language's distributions over character classes and over common words plus "other"."""

    kind_shares: np.ndarray
    words: list[str]
    word_shares: np.ndarray
    n_words: int

    @property
    def letter_share(self) -> float:
        return (
            self.kind_shares[CharClass.VOWEL] + self.kind_shares[CharClass.OTHER_LETTER]
        )

    @property
    def common_share(self) -> float:
        return 1 - self.word_shares[-1]


def fit_references(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> dict[str, LanguageReference]:
    """Fit one reference per ``lang`` value from the documents that pass the base rules.

    Each character class share is the median over documents, which makes it robust to junk.
    Documents without a language are grouped under the empty string.
    """
    counts_df = checkpoint_with_cleanup(
        _count_language_stats(_with_language(docs), rules)
        .groupBy(*_COUNT_KEYS)
        .agg(F.sum("n").alias("n"))
    ).frame
    totals_df = (
        counts_df.where("word IS NULL")
        .groupBy("lang")
        .agg(
            expr("sum(n) FILTER (WHERE kind = 0) AS documents"),
            expr("sum(n) FILTER (WHERE kind IS NULL) AS words"),
        )
        .where(col("documents") >= rules.min_documents)
    )
    languages = collect_bounded(totals_df, MAX_LANGUAGES, "languages")
    languages_df = create_local_frame(
        docs.sparkSession, languages, "lang string, documents long, words long"
    )
    counts_df = counts_df.join(broadcast(languages_df), "lang")
    cumulative_count = F.sum("n").over(
        Window.partitionBy("lang", "kind").orderBy("step")
    )
    medians_df = (
        counts_df.where("kind IS NOT NULL")
        .withColumn("so_far", cumulative_count)
        .where("2 * so_far >= documents")
        .groupBy("lang", "word", "kind")
        .agg(F.min("step").alias("n"))
    )
    frequent_words_df = counts_df.where(
        f"kind IS NULL AND n * {_COMMON_ONE_IN} >= words"
    )
    stats_by_lang = defaultdict(list)
    for row in medians_df.union(
        frequent_words_df.select(*medians_df.columns)
    ).collect():
        stats_by_lang[row.lang].append(row)
    return {
        lang: _build_reference(stats_by_lang[lang], rules.common_words)
        for lang in sorted(stats_by_lang)
    }


def score_quality(
    docs: DataFrame,
    references: Mapping[str, LanguageReference] | None = None,
    rules: QualityRules = QualityRules(),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Score every document against ``references``, which are fitted on ``docs`` by default.

    Returns ``doc_id``; the counts ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words``; ``base_failed``; ``kept``; the distances to the nearest applicable
    references (see :class:`QualityRules`); and the ``carry`` columns. If a document's language has
    no reference, or no reference is applicable, only the base rules apply.

    Null text has no words and fails. Long texts are never truncated. Rows are scored
    independently, so null ids and duplicate rows pass through.
    """
    references = fit_references(docs, rules) if references is None else references
    texts = _with_language(docs, carry)
    reference_set = _ReferenceSet.of(references, rules)

    def score_batches(
        input_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.portions(input_batches):
            scores = _compute_scores(batch["text"], batch["lang"], reference_set, rules)
            yield batches.append_columns(batch.drop_columns(["text", "lang"]), **scores)

    return unpack_carried_columns(
        texts.mapInArrow(
            score_batches, extend_schema(texts.drop("text", "lang"), _SCORE_SCHEMA)
        )
    )


@dataclass(frozen=True)
class _ReferenceSet:
    """Fitted languages (``judged``), valid references (``sound``) and fallbacks (``stand_ins``)."""

    judged: list[str]
    sound: Mapping[str, LanguageReference]
    stand_ins: set[str]

    @staticmethod
    def of(
        references: Mapping[str, LanguageReference], rules: QualityRules
    ) -> _ReferenceSet:
        valid_refs = {
            lang: reference
            for lang, reference in references.items()
            if reference.letter_share >= rules.min_letter_share
        }
        fallback_langs = [
            lang
            for lang in valid_refs
            if valid_refs[lang].common_share >= rules.min_common_share
        ]
        fallback_langs.sort(key=lambda lang: (-valid_refs[lang].n_words, lang))
        return _ReferenceSet(
            list(references), valid_refs, set(fallback_langs[: rules.stand_ins])
        )

    def vouching_for(self, langs: pa.Array) -> dict[str, LanguageReference]:
        """Return the references applicable to documents with these language labels."""
        candidate_langs = self.stand_ins.union(langs.unique().to_pylist())
        return {
            lang: self.sound[lang]
            for lang in sorted(candidate_langs)
            if lang in self.sound
        }


def _with_language(docs: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    lang = col("lang").cast("string") if "lang" in docs.columns else lit(None)
    return select_texts(docs, carry, lang=coalesce(lang, lit("")))


def _count_language_stats(texts: DataFrame, rules: QualityRules) -> DataFrame:
    """Return partial per-language counts ``n`` of each word, all words and each class share."""

    def sum_counts(tables: list[pa.Table]) -> pa.Table:
        groups = pa.concat_tables(tables, promote_options="default").group_by(
            _COUNT_KEYS, False
        )
        return groups.aggregate([("n", "sum")]).rename_columns({"n_sum": "n"})

    def count_batches(
        input_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches.portions(input_batches):
            buffer += _count_chunk_stats(batch["text"], batch["lang"], rules)
            if sum(map(len, buffer)) > _COUNT_BUFFER_ROWS:
                yield from sum_counts(buffer).to_batches()
                buffer = []
        if buffer:
            yield from sum_counts(buffer).to_batches()

    return texts.mapInArrow(
        count_batches, "lang string, word string, kind long, step long, n long"
    )


def _count_chunk_stats(
    texts: pa.Array, langs: pa.Array, rules: QualityRules
) -> list[pa.Table]:
    words = batches.split_words(texts)
    encoded_langs = langs.dictionary_encode()
    n_words = np.diff(words.offsets)
    passed = ~rules.base_failed(n_words, profile.count_repeated_words(words))
    rows = np.flatnonzero(passed)

    class_counts = profile.count_char_classes(texts)[rows]
    steps = np.rint(
        _SHARE_STEPS
        * class_counts
        / np.maximum(class_counts.sum(axis=1, keepdims=True), 1)
    )
    shares = {
        "lang": langs.take(np.repeat(rows, len(CharClass))),
        "kind": np.tile(np.arange(len(CharClass)), len(rows)),
        "step": steps.astype(np.int64).ravel(),
    }

    normalised = profile.normalise_words(words.distinct)
    lengths = pc.utf8_length(normalised).to_numpy()
    is_short = (lengths > 0) & (lengths <= rules.common_word_length)
    lang_word_keys = (
        np.repeat(encoded_langs.indices.to_numpy().astype(np.int64), n_words)
        * len(normalised)
        + words.codes
    )
    lang_word_keys, counts = np.unique_counts(
        lang_word_keys[is_short[words.codes] & np.repeat(passed, n_words)]
    )
    frequencies = {
        "lang": encoded_langs.dictionary.take(lang_word_keys // len(normalised)),
        "word": normalised.take(lang_word_keys % len(normalised)),
        "n": counts,
    }
    return [
        pa.table({**shares, "n": np.ones(steps.size, np.int64)}),
        pa.table({"lang": langs.take(rows), "n": n_words[rows]}),
        pa.table(frequencies),
    ]


def _build_reference(rows: Sequence[Row], n_common_words: int) -> LanguageReference:
    steps, counts = np.zeros(len(CharClass)), {}
    for row in rows:
        if row.kind is None:
            counts[row.word] = row.n
        else:
            steps[row.kind] = row.n
    total = max(counts.pop(None), 1)
    words = sorted(counts, key=lambda word: (-counts[word], word))[:n_common_words]
    word_counts = np.array(
        [*map(counts.get, words), total - sum(map(counts.get, words))]
    )
    return LanguageReference(
        steps / max(steps.sum(), 1), words, word_counts / total, total
    )


def _compute_scores(
    texts: pa.Array, langs: pa.Array, reference_set: _ReferenceSet, rules: QualityRules
) -> dict[str, np.ndarray | pa.Array]:
    words = batches.split_words(texts)
    class_counts = profile.count_char_classes(texts)
    n_words = np.diff(words.offsets)
    n_repeat_words = profile.count_repeated_words(words)
    base_failed = rules.base_failed(n_words, n_repeat_words)

    char_distance, word_distance = np.full((2, len(texts)), np.nan)
    references = reference_set.vouching_for(langs)
    for lang, word_counts in zip(references, _common_word_counts(words, references)):
        matches_lang = pc.equal(langs, lang).to_numpy(zero_copy_only=False)
        rows = np.flatnonzero(matches_lang | (lang in reference_set.stand_ins))
        reference = references[lang]
        np.fmin.at(
            char_distance,
            rows,
            profile.jensen_shannon_distance(class_counts[rows], reference.kind_shares),
        )
        np.fmin.at(
            word_distance,
            rows,
            profile.jensen_shannon_distance(word_counts[rows], reference.word_shares),
        )

    def exceeds_limit(
        distance: np.ndarray, limit: float, n_bins: int, n_samples: np.ndarray
    ) -> np.ndarray:
        sampling_noise = n_bins / (8 * np.log(2) * np.maximum(n_samples, 1))
        return distance**2 > limit**2 + rules.noise_allowance * sampling_noise

    diverges = exceeds_limit(
        char_distance,
        rules.max_character_distance,
        len(CharClass),
        class_counts.sum(axis=1),
    )
    diverges |= exceeds_limit(
        word_distance, rules.max_word_distance, rules.common_words, n_words
    )
    has_reference = pc.is_in(
        langs, pa.array(reference_set.judged, langs.type)
    ).to_numpy(zero_copy_only=False)
    return {
        "n_words": n_words,
        "word_chars": class_counts.sum(axis=1)
        - class_counts[:, CharClass.SPACE]
        - class_counts[:, CharClass.LINE_BREAK],
        "n_symbols": class_counts[:, CharClass.SYMBOL],
        "n_dup_lines": np.fromiter(
            map(profile.repeated_lines, batches.to_python_bytes(texts)), np.int64
        ),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & ~(diverges & has_reference),
        "character_distance": pa.array(
            char_distance, mask=np.isnan(char_distance) | (n_words == 0)
        ),
        "word_distance": pa.array(
            word_distance, mask=np.isnan(word_distance) | (n_words == 0)
        ),
    }


def _common_word_counts(
    words: batches.EncodedWords, references: Mapping[str, LanguageReference]
) -> Iterator[np.ndarray]:
    """Yield a count matrix per reference: a row per text, a column per common word plus "other"."""
    normalised = profile.normalise_words(words.distinct)
    n_words = np.diff(words.offsets)
    vocab = sorted(
        {word for reference in references.values() for word in reference.words}
    )
    vocab_ids = (
        pc.index_in(normalised, pa.array(vocab, normalised.type))
        .fill_null(-1)
        .to_numpy()[words.codes]
    )
    word_row_keys = (vocab_ids.astype(np.int64) << 32) + batches.parent_indices(
        words.offsets
    )
    word_row_keys, key_counts = np.unique_counts(word_row_keys[vocab_ids >= 0])
    word_to_id = {word: vocab_id for vocab_id, word in enumerate(vocab)}
    for reference in references.values():
        columns = np.full(len(vocab), -1)
        columns[[word_to_id[word] for word in reference.words]] = np.arange(
            len(reference.words)
        )
        counts = np.zeros((len(n_words), len(reference.words) + 1), np.int64)
        counts[word_row_keys & 0xFFFFFFFF, columns[word_row_keys >> 32]] = key_counts
        counts[:, -1] = n_words - counts[:, :-1].sum(axis=1)
        yield counts
