"""License notice detection using conditional compression.

A text block that contains a template compresses much better when that template is used as the dictionary.
Templates are ranked by compression savings, and the top candidates are then diffed against the block word by
word, because a single token such as "NC" or a version number changes the license but barely affects the size.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import from_arrow_type

from tasteweave.llm.columns import isolate_passthrough_columns
from tasteweave.llm.license_templates import (
    ALLOWED_EDITS,
    NEGATIONS,
    SPDX_TAG,
    TEMPLATES,
    LicenseTemplate,
)
from tasteweave.llm.workers import ship_package

Words = tuple[str, ...]

_WORD = re.compile(r"[vV](?=\d)|\d+(?:\.\d+)+|[^\W_]+")
_NEGATION = re.compile(rf"\b(?:{'|'.join(NEGATIONS)})\b|n['’]t\b", re.IGNORECASE)
_SPDX_ID = r"[a-z0-9]+(?:[.-][a-z0-9]+)*\+?(?: +WITH +[a-z0-9]+(?:[.-][a-z0-9]+)*)?"
_SPDX_EXPRESSION = re.compile(
    rf"{SPDX_TAG}[ (]*({_SPDX_ID}(?:[ )]+(?:AND|OR)[ (]+{_SPDX_ID})*)", re.IGNORECASE
)
_MAX_CLAUSE_LENGTH = 300
_MAX_GAP = 12


class LicenseNotice(NamedTuple):
    """A detected notice. `reduction` is the template's compression savings as a fraction of its maximum."""

    license: str
    start: int
    end: int
    confirmed: bool
    reduction: float
    similarity: float
    differences: str


_ARROW_TYPES = {
    str: pa.string(),
    int: pa.int64(),
    bool: pa.bool_(),
    float: pa.float64(),
}
_NOTICES_TYPE = pa.list_(
    pa.struct(
        [
            (name, _ARROW_TYPES[py_type])
            for name, py_type in LicenseNotice.__annotations__.items()
        ]
    )
)


@dataclass(frozen=True)
class LicenseScanSettings:
    """Scan settings. Templates that reach `min_reduction` are diffed, and reported if they reach `min_similarity`."""

    templates: Sequence[LicenseTemplate] = TEMPLATES
    min_reduction: float = 0.3
    min_similarity: float = 0.8

    def __post_init__(self):
        object.__setattr__(self, "templates", tuple(self.templates))
        for template in self.templates:
            if len(_words(template.text)) < 2:
                raise ValueError(f"the template for {template.license} needs two words")

    def most_missing(self, words: Words) -> int:
        """Return the maximum number of template words a passage can omit and still reach `min_similarity`."""
        return len(words) - math.ceil(
            len(words) * self.min_similarity / (2 - self.min_similarity) - 1e-9
        )

    def cues(self) -> str:
        """Build a keyword prefilter regex that matches every text containing a notice.

        Each template contributes one more word than a match may omit, so there are no false negatives.
        """
        template_words = [_words(template.text) for template in self.templates]
        keywords = {
            word
            for words in template_words
            for word in sorted(words, key=len)[-self.most_missing(words) - 1 :]
        }
        patterns = (
            re.escape(word).replace("licens", "licen[cs]") for word in sorted(keywords)
        )
        return "|".join(
            r"version|(?:^|\PL)v(?:\PL|$)" if pattern == "version" else pattern
            for pattern in patterns
        )


def scan_licenses(
    docs: DataFrame, search: LicenseScanSettings | None = None
) -> DataFrame:
    """Add `notices` (in text order) and `licenses` (the distinct confirmed licenses) to each row of `docs`.

    Each notice includes its span in code points and its `differences` from the template, e.g. "[-2.0-]{+1.1+}".
    It is confirmed only if all differences are allowlisted and its clause contains no negation. An SPDX
    expression produces one notice per identifier, confirmed if a template has that exact identifier.

    Matching ignores case, punctuation and line breaks. Overlapping notices are resolved by best word match, then
    earliest position, then license. Each row is scanned independently and in full, so null ids and duplicate
    rows need no special handling. Null or empty text has no notices. Other columns pass through, and empty
    input produces empty output.
    """
    ship_package(docs.sparkSession)
    search = search or LicenseScanSettings()
    prefilter_pattern = search.cues()

    def find_notices(texts: pa.Array) -> pa.Array:
        hits = pc.match_substring_regex(
            texts, prefilter_pattern, ignore_case=True
        ).to_pylist()
        matcher = _get_matcher(search)
        return pa.array(
            [
                matcher.scan(text.as_py()) if hit else []
                for text, hit in zip(texts, hits)
            ],
            _NOTICES_TYPE,
        )

    rows, restore = isolate_passthrough_columns(docs, "text")
    scanned = rows.withColumn(
        "notices", arrow_udf(find_notices, from_arrow_type(_NOTICES_TYPE))("text")
    )
    licenses = expr(
        "sort_array(array_distinct(filter(notices, notice -> notice.confirmed).license))"
    )
    return restore(scanned.withColumn("licenses", licenses), "licenses", "notices")


def _words(text: str) -> Words:
    normalized = (
        word.lower().replace("licenc", "licens") for word in _WORD.findall(text)
    )
    return tuple("version" if word == "v" else word for word in normalized)


class _Compressor:
    """Measures the compressed size of word sequences, optionally using a template as a raw-content dictionary."""

    def __init__(self, dictionary_words: Words = ()):
        content = f" {' '.join(dictionary_words)} ".encode().rjust(8)
        dictionary = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        self._compressor = zstandard.ZstdCompressor(
            level=9, dict_data=dictionary, write_content_size=False
        )

    def size(self, words: Words) -> int:
        # Pad the input because Zstandard does not search for matches in the last few bytes.
        return len(
            self._compressor.compress(f" {' '.join(words)} \0\1\2\3\4\5\6\7".encode())
        )


class _LicenseMatcher:
    def __init__(self, search: LicenseScanSettings):
        self._search = search
        self._wordings = [_words(template.text) for template in search.templates]
        self._plain = _Compressor()
        self._primed = [_Compressor(words) for words in self._wordings]
        self._possible_savings = [
            max(self._plain.size(words) - compressor.size(words), 1)
            for words, compressor in zip(self._wordings, self._primed)
        ]
        self._word_pairs = {
            bigram for words in self._wordings for bigram in pairwise(words)
        }
        self._fewest_present = [
            len(words) - search.most_missing(words) for words in self._wordings
        ]
        self._templates_with = defaultdict(lambda: defaultdict(list))
        for template_idx, words in enumerate(self._wordings):
            stride = 1 << (len(words) * 3 // 2).bit_length()
            for word in words:
                self._templates_with[stride][word].append(template_idx)
        self._notices_in = lru_cache(maxsize=1024)(self._rank_and_confirm)

    def scan(self, text: str) -> list[LicenseNotice]:
        """Return the notices in `text`. Where they overlap, keep the one with the highest word match score."""
        words = _words(text)
        candidates = [
            (-score, block_start + notice.start, block_start + notice.end, notice)
            for block_start, block_end, stride in self._blocks(words)
            for score, notice in self._notices_in(words[block_start:block_end], stride)
        ]
        spans = [match.span() for match in _WORD.finditer(text)] if candidates else []
        covered, notices = bytearray(len(words)), []
        for _, start, end, notice in sorted(candidates):
            if not any(covered[start:end]):
                covered[start:end] = b"\1" * (end - start)
                notices += self._read_in_context(
                    text, notice._replace(start=spans[start][0], end=spans[end - 1][1])
                )
        return sorted(notices, key=lambda notice: notice.start)

    def _read_in_context(self, text: str, notice: LicenseNotice) -> list[LicenseNotice]:
        """Expand an SPDX expression into one notice per identifier, or check any other notice for negation."""
        spdx_match = _SPDX_EXPRESSION.match(text, notice.start)
        if not spdx_match:
            return [
                notice._replace(
                    confirmed=notice.confirmed
                    and not _is_negated(text, notice.start, notice.end)
                )
            ]
        known_ids = {
            template.license.lower(): template.license
            for template in self._search.templates
        }
        notices = []
        for raw_id in re.split(r"(?i)[ )]+(?:AND|OR)[ (]+", spdx_match[1]):
            base_id, version_suffix = re.fullmatch(
                r"(.*?)(-only|-or-later|\+|)", raw_id.lower()
            ).groups()
            license_id = (
                known_ids[base_id] + version_suffix if base_id in known_ids else raw_id
            )
            is_verbatim = spdx_match[1].lower() == notice.license.lower()
            differences = (
                ""
                if is_verbatim
                else _format_edits([((notice.license,), (spdx_match[1],))])
            )
            updates = {
                "license": license_id,
                "end": spdx_match.end(),
                "differences": differences,
            }
            notices.append(notice._replace(confirmed=base_id in known_ids, **updates))
        return notices

    def _blocks(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """Yield (start, end, stride) for candidate blocks, taken from regions dense in template bigrams.

        Long regions are split into overlapping blocks, once per template stride, because a short
        template's compression savings would be undetectable in a long block.
        """
        regions: list[list[int]] = []
        for i, bigram in enumerate(pairwise(words)):
            if bigram in self._word_pairs:
                if not regions or i - regions[-1][1] > _MAX_GAP:
                    regions.append([i, i])
                regions[-1][1] = i + 2
        for region_start, region_end in regions:
            for stride in self._templates_with:
                for start in range(
                    max(region_start - 1, 0),
                    max(region_end - stride, region_start + 1),
                    stride,
                ):
                    yield start, min(start + 2 * stride, region_end) + 1, stride

    def _rank_and_confirm(
        self, block: Words, stride: int
    ) -> list[tuple[int, LicenseNotice]]:
        """Rank templates by compression savings and verify those that reach `min_reduction`.

        Templates with too few words in the block cannot match, so they are pruned before compression.
        """
        overlap_counts = Counter(
            idx
            for word in set(block)
            for idx in self._templates_with[stride].get(word, ())
        )
        candidates = [
            idx
            for idx, count in overlap_counts.items()
            if count >= self._fewest_present[idx]
        ]
        baseline_size = self._plain.size(block) if candidates else 0
        savings = {
            idx: baseline_size - self._primed[idx].size(block) for idx in candidates
        }
        ranking = sorted(
            (
                (saving / self._possible_savings[idx], idx)
                for idx, saving in savings.items()
            ),
            reverse=True,
        )
        return [
            scored_notice
            for reduction, idx in ranking
            if reduction >= self._search.min_reduction
            for scored_notice in self._confirm(idx, block, reduction)
        ]

    def _confirm(
        self, template_idx: int, block: Words, reduction: float
    ) -> Iterator[tuple[int, LicenseNotice]]:
        """Yield (score, notice) for each template match in the block. The score is matching minus differing words."""
        template_words = self._wordings[template_idx]
        license_id = self._search.templates[template_idx].license
        matcher = SequenceMatcher(None, template_words, block, autojunk=False)
        pending_ranges = [(0, len(block))]
        while pending_ranges:
            range_start, range_end = pending_ranges.pop()
            anchor = matcher.find_longest_match(
                0, len(template_words), range_start, range_end
            )
            if anchor.size < 2:
                continue
            margin = len(template_words) // 4 + 2
            lower = max(anchor.b - anchor.a - margin, range_start)
            upper = min(anchor.b - anchor.a + len(template_words) + margin, range_end)
            start, end, edits = _diff_words(template_words, block[lower:upper])
            n_removed, n_added = (
                sum(len(edit[side]) for edit in edits) for side in (0, 1)
            )
            n_matched = len(template_words) - n_removed
            similarity = 2 * n_matched / (2 * n_matched + n_removed + n_added)
            start, end = lower + start, lower + end
            if similarity >= self._search.min_similarity:
                confirmed = all(
                    (" ".join(removed), " ".join(added)) in ALLOWED_EDITS
                    for removed, added in edits
                )
                notice = LicenseNotice(
                    license_id,
                    start,
                    end,
                    confirmed,
                    reduction,
                    similarity,
                    _format_edits(edits),
                )
                yield n_matched - n_removed - n_added, notice
            else:
                start, end = anchor.b, anchor.b + anchor.size
            pending_ranges += [(range_start, start), (end, range_end)]


def _diff_words(
    template: Words, passage: Words
) -> tuple[int, int, list[tuple[Words, Words]]]:
    """Return the span of `passage` aligned with `template`, and its (removed, added) edits relative to the template."""
    opcodes = SequenceMatcher(None, template, passage, autojunk=False).get_opcodes()
    equal_ops = [op for op in opcodes if op[0] == "equal"]
    start = max(equal_ops[0][3] - equal_ops[0][1], 0)
    end = min(equal_ops[-1][4] + len(template) - equal_ops[-1][2], len(passage))
    edits = [
        (template[i1:i2], passage[max(j1, start) : min(j2, end)])
        for tag, i1, i2, j1, j2 in opcodes
        if tag != "equal"
    ]
    return start, end, [edit for edit in edits if any(edit)]


def _is_negated(text: str, start: int, end: int) -> bool:
    """Return whether the clause around a span has a negation. A capitalized word starting a line begins a new clause."""
    before = re.split(
        r"[.;!?]\s|\n\s*\n", text[max(start - _MAX_CLAUSE_LENGTH, 0) : start]
    )[-1]
    after = re.split(r"[.,;:!?(\n]", text[end : end + _MAX_CLAUSE_LENGTH])[0]
    starts_clause = text[start : start + 2].istitle() and re.search(r"\n\W*\Z", before)
    return bool(_NEGATION.search(after if starts_clause else f"{before} {after}"))


def _format_edits(edits: Sequence[tuple[Words, Words]]) -> str:
    formatted = (
        f"[-{' '.join(removed)}-]{{+{' '.join(added)}+}}" for removed, added in edits
    )
    return " ".join(formatted).replace("[--]", "").replace("{++}", "")


@lru_cache(maxsize=1)
def _get_matcher(search: LicenseScanSettings) -> _LicenseMatcher:
    """Return a cached matcher, shared by all tasks on a Python worker."""
    return _LicenseMatcher(search)
