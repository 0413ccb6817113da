"""Sparse TF-IDF cosine similarity between a text and a fixed set of templates."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import chain, pairwise

_WORD_PATTERN = re.compile(r"[^\W_]+")


class TemplateIndex:
    """An inverted index from unigrams and bigrams to their weights in L2-normalised template vectors.

    A term's weight is ``1 + ln(count)`` times its IDF over the templates. Out-of-vocabulary terms
    therefore get the highest IDF and lower every similarity score.
    """

    def __init__(self, templates: Sequence[str]) -> None:
        counts_by_template = [_count_terms(template) for template in templates]
        doc_freqs = Counter(chain.from_iterable(counts_by_template))
        self._unseen_idf = 1 + math.log(1 + len(templates))
        self._idf = {
            term: self._unseen_idf - math.log(1 + n) for term, n in doc_freqs.items()
        }
        self._postings = defaultdict(list)
        for template_index, term_counts in enumerate(counts_by_template):
            for term, weight in self._unit_vector(term_counts).items():
                self._postings[term].append((template_index, weight))

    def cosines(self, text: str) -> dict[int, float]:
        """Return cosine similarities by template index, for templates that share a term with the text."""
        similarities = defaultdict(float)
        for term, weight in self._unit_vector(_count_terms(text)).items():
            for template_index, template_weight in self._postings[term]:
                similarities[template_index] += weight * template_weight
        return similarities

    def _unit_vector(self, term_counts: Counter) -> dict:
        """Return L2-normalised TF-IDF weights. Out-of-vocabulary terms contribute only to the norm."""
        vocab_counts = {
            term: term_counts[term] for term in term_counts.keys() & self._idf.keys()
        }
        weights = {
            term: (1 + math.log(count)) * self._idf[term]
            for term, count in vocab_counts.items()
        }
        oov_histogram = Counter(term_counts.values()) - Counter(vocab_counts.values())
        oov_sum_squares = sum(
            n * (1 + math.log(count)) ** 2 for count, n in oov_histogram.items()
        )
        norm = math.hypot(
            *weights.values(), self._unseen_idf * math.sqrt(oov_sum_squares)
        )
        return {term: weight / norm for term, weight in weights.items()}


def _count_terms(text: str) -> Counter:
    words = _WORD_PATTERN.findall(text.lower())
    return Counter(chain(words, pairwise(words)))
