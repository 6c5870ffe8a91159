"""Extract the main text of web pages using per-host wrapper induction.

The DOM trees of a host's pages are aligned by simple tree matching (Yang, 1991) and merged into one tree of slots, the
wrapper. Text that is constant within its slot is template text. The slot with the most non-template prose is selected
as the article container across pages, so a page whose comments are longer than its article is still handled correctly.
Within the article, comments are detected by structure: repeated records with no heading that share a template line.
Elements whose names only suggest boilerplate are also checked against slot statistics. Tables are classified whole.

Large hosts are hash-partitioned into cohorts, and each cohort induces its own wrapper. This way every page
contributes, pages are shuffled once, and no task holds more than one cohort in memory.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import cached_property
from itertools import groupby
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortlist.llm.batches import coalesce_batches, iter_groups, split_batches_by_bytes
from shortlist.llm.dom import HEADING_TAGS, LINE_TAG, PROSE_TAGS, Node, parse_page
from shortlist.operators.joins import lookup_join
from shortlist.sources.storage import materialize

_HOST_PATTERN = r"^\s*(?:[A-Za-z][\w+.-]*://|//)?(?:[^/?#@]*@)?([^/?#\s]*)"

# A line is template text if it occurs on this fraction of its slot's pages. Prose has a higher minimum page count.
_CONSTANT_SHARE = 0.7
_LEAST_PAGES = 2
_LEAST_PAGES_FOR_PROSE = 3

# A slot holds rotating content, such as notices or ads, if its lines occur at least this many times on average.
_ROTATION = 5

# Approximate minimum pages per cohort, regardless of page size, so that line frequencies are meaningful.
_MIN_COHORT_SIZE = 8

# Minimum number of same-label records in a cohort needed to classify them as comments.
_MIN_COMMENTS = 5

# Tags that may wrap a comment, and tags that mark a record as a section, code listing or figure instead.
_RECORD_TAGS = {"div", "li", "section"}
_ARTICLE_TAGS = HEADING_TAGS | {"pre", "figcaption"}

# Weight of template text relative to non-template text when locating the article.
_CONSTANT_WEIGHT = 0.02

# A block whose link density exceeds this ratio is a menu.
_MENU_RATIO = 0.6
_NON_MENU_TAGS = HEADING_TAGS | {LINE_TAG, "p", "li", "td"}

# An unnamed sibling continues the article if its average prose score is at least this fraction of the article's.
_SIBLING_RATIO = 0.25

# Matching tables with at least this many sibling pairs are computed a row at a time. The result is the same.
_LARGE_TABLE_PAIRS = 2**12


class Slot:
    """A template node that tracks its page count (`pages`), page count per line and total `prose` score."""

    def __init__(self, label: str):
        self.label = label
        self.tag = label.partition(" ")[0]
        self.children = []
        self.pages = 0
        self.lines = Counter()
        self.n_lines = 0
        self.prose = 0.0
        self.tables = Counter()

    @property
    def usual_prose(self) -> float:
        return self.prose / (self.pages + 1)

    def walk(self) -> Iterator["Slot"]:
        yield self
        for child in self.children:
            yield from child.walk()

    @cached_property
    def comment_labels(self) -> set[str]:
        """Labels of the child slots classified as comments. Only valid after all `_Page.vote` calls."""
        children_by_label = defaultdict(list)
        for child in self.children:
            if child.children and child.tag in _RECORD_TAGS:
                children_by_label[child.label].append(child)
        return {
            label
            for label, records in children_by_label.items()
            if _are_comments(records)
        }


def _are_comments(records: list[Slot]) -> bool:
    """Return whether same-label slots share a line, such as "Reply", and contain no varying article elements."""
    slots = [slot for record in records for slot in record.walk()]
    line_counts = Counter()
    record_counts = Counter()
    n_records = sum(record.pages for record in records)
    if n_records < _MIN_COMMENTS or any(
        slot.tag in _ARTICLE_TAGS and len(slot.lines) > 1 for slot in slots
    ):
        return False
    for record in records:
        record_counts.update({text for slot in record.walk() for text in slot.lines})
    for slot in slots:
        line_counts.update(slot.lines)
    return any(
        record_counts[text] > 1 and count >= _CONSTANT_SHARE * n_records
        for text, count in line_counts.items()
    )


def _is_leaf(node: Node) -> bool:
    return all(child.tag == LINE_TAG for child in node.children)


def _get_data_table_lines(node: Node) -> list[Node]:
    """Return the lines of a table whose cells contain only text, or an empty list for any other node."""
    if node.tag != "table" or not all(
        _is_leaf(cell) for cell in node.walk() if cell.tag in ("td", "th")
    ):
        return []
    return [descendant for descendant in node.walk() if descendant.text]


class _NodeRun:
    """A single node or consecutive same-label leaves, such as an article's paragraphs. Each run maps to one slot."""

    def __init__(self, nodes: list[Node]):
        self.nodes = nodes
        self.label = nodes[0].label
        self.children = []
        self.lines = []
        if _is_leaf(nodes[0]):
            self.lines = [
                line for node in nodes for line in node.children or [node] if line.text
            ]
        else:
            child_groups = groupby(
                nodes[0].children,
                lambda child: child.label if _is_leaf(child) else child,
            )
            self.children = [_NodeRun(list(members)) for _, members in child_groups]


def _build_matching_table(
    slots: list[Slot], runs: list[_NodeRun], cache: dict
) -> list[list[int]]:
    table = [[0] * (len(runs) + 1)]
    for slot in slots:
        prev_row, row = table[-1], [0]
        for j, run in enumerate(runs):
            match_score = (
                prev_row[j] + _count_matching_nodes(slot, run, cache)
                if slot.label == run.label
                else 0
            )
            row.append(max(row[-1], prev_row[j + 1], match_score))
        table.append(row)
    return table


def _tree_signature(tree: Slot | _NodeRun) -> tuple:
    return tree.label, *map(_tree_signature, tree.children)


class _CheckpointedMatchingTable:
    """A matching table for long lists that deduplicates subtrees and recomputes most rows from checkpoints."""

    def __init__(self, slots: list[Slot], runs: list[_NodeRun]):
        unique_runs = {}
        self._kinds = np.array(
            [
                unique_runs.setdefault(_tree_signature(run), (len(unique_runs), run))[0]
                for run in runs
            ]
        )
        self._slots = slots
        self._runs = [run for _, run in unique_runs.values()]
        self._gains = {}
        self._step = isqrt(len(slots))
        self._firsts = [np.zeros(len(runs) + 1, np.int32)]
        for block in range(len(slots) // self._step + 1):
            self._compute(block)
            self._firsts.append(self._rows[-1])

    def _compute(self, block: int) -> None:
        self._start, self._rows = block * self._step, [self._firsts[block]]
        if len(self._gains) > self._step:
            self._gains.clear()
        for slot in self._slots[self._start : self._start + self._step]:
            if (signature := _tree_signature(slot)) not in self._gains:
                gains = [
                    (
                        _count_matching_nodes(slot, run, {})
                        if slot.label == run.label
                        else 0
                    )
                    for run in self._runs
                ]
                self._gains[signature] = np.array(gains, np.int32)
            row = self._rows[-1].copy()
            row[1:] = np.maximum(
                row[1:], row[:-1] + self._gains[signature][self._kinds]
            )
            self._rows.append(np.maximum.accumulate(row))

    def __getitem__(self, row: int) -> np.ndarray:
        if not 0 <= row - self._start < len(self._rows):
            self._compute(row // self._step)
        return self._rows[row - self._start]


def _count_matching_nodes(slot: Slot, run: _NodeRun, cache: dict) -> int:
    """Return the maximum number of node pairs that preserve sibling order and hierarchy (simple tree matching)."""
    if (slot, run) not in cache:
        slots, runs = slot.children, run.children
        is_large = len(slots) * len(runs) >= _LARGE_TABLE_PAIRS
        cache[slot, run] = (
            _CheckpointedMatchingTable(slots, runs)
            if is_large
            else _build_matching_table(slots, runs, cache)
        )
    return 1 + cache[slot, run][len(slot.children)][-1]


def _align(slot: Slot, run: _NodeRun, cache: dict) -> list[tuple[Slot, _NodeRun]]:
    """Pair `run` and its descendants with slots, inserting new slots for unmatched runs."""
    _count_matching_nodes(slot, run, cache)
    table = cache[slot, run]
    slots = [*slot.children]
    runs = [*run.children]
    reversed_slots, pairs = [], [(slot, run)]
    while runs:
        best_score = table[len(slots)][len(runs)]
        score_without_run = table[len(slots)][len(runs) - 1]
        if slots and best_score == table[len(slots) - 1][len(runs)]:
            reversed_slots.append(slots.pop())
        else:
            reversed_slots.append(
                Slot(runs[-1].label) if best_score == score_without_run else slots.pop()
            )
            pairs += _align(reversed_slots[-1], runs.pop(), cache)
    slot.children = slots + reversed_slots[::-1]
    return pairs


class _Page:
    """A page whose nodes have been aligned with the slots of a wrapper."""

    def __init__(self, html: str, wrapper: Slot):
        title, self.root = parse_page(html)
        self.pairs = _align(wrapper, _NodeRun([self.root]), {})
        self.slots = {
            node: slot for slot, run in self.pairs for node in run.nodes + run.lines
        }
        self.lines = [node for node in self.root.walk() if node.text]
        # Include the h1 text because some hosts use the same title on every page.
        self.title = title, *(
            line.text for line in self.lines if line.parent.tag == "h1"
        )

    def repeats(self, other: "_Page") -> bool:
        texts = {line.text for line in other.lines}
        return (
            2 * sum(line.size for line in self.lines if line.text in texts)
            >= self.root.size
        )

    def vote(self) -> None:
        for slot, run in self.pairs:
            texts = {line.text for line in run.lines}
            slot.pages, slot.n_lines = slot.pages + 1, slot.n_lines + len(texts)
            slot.lines.update(texts)
            if cells := _get_data_table_lines(run.nodes[0]):
                slot.tables[tuple(cell.text for cell in cells)] += 1

    def is_template(self, line: Node) -> bool:
        slot = self.slots[line]
        min_pages = (
            _LEAST_PAGES_FOR_PROSE if line.parent.label in PROSE_TAGS else _LEAST_PAGES
        )
        is_rotating = (
            line.parent.label not in PROSE_TAGS
            and slot.n_lines >= _ROTATION * len(slot.lines)
        )
        return slot.lines[line.text] >= (
            min_pages if is_rotating else max(min_pages, _CONSTANT_SHARE * slot.pages)
        )

    def weigh(self) -> None:
        """Add each line's prose score to the slot of its nearest container, skipping paragraphs and lists."""
        for _, run in self.pairs:
            if run.lines:
                start = run.nodes[0] if len(run.nodes) == 1 else run.nodes[0].parent
                container = next(
                    node
                    for node in start.ancestors()
                    if node.tag != LINE_TAG and node.tag not in PROSE_TAGS
                )
                for line in run.lines:
                    weight = _CONSTANT_WEIGHT if self.is_template(line) else 1
                    self.slots[container].prose += weight * (line.size - line.linked)

    def _article(self, main_node: Node) -> list[Node]:
        if article_node := next(
            (node for node in main_node.ancestors() if node.tag == "article"), None
        ):
            return [article_node]

        def is_article_part(sibling: Node) -> bool:
            has_enough_prose = (
                self.slots[sibling].usual_prose
                >= _SIBLING_RATIO * self.slots[main_node].usual_prose
            )
            is_named = main_node.label not in ("div", "td")
            return sibling.label in PROSE_TAGS or (
                sibling.label == main_node.label and (has_enough_prose or is_named)
            )

        return (
            list(filter(is_article_part, main_node.parent.children))
            if main_node.parent
            else [main_node]
        )

    def _is_comment(self, node: Node, main_node: Node) -> bool:
        """Return whether `node` is a detected comment record or a nested article, HTML's markup for a comment.

        Nodes with the same parent and label as `main_node` or one of its ancestors are never comments.
        """
        is_nested = node.tag == "article" and any(
            ancestor.tag == "article" for ancestor in node.parent.ancestors()
        )
        if not is_nested and node.label not in self.slots[node.parent].comment_labels:
            return False
        return not any(
            ancestor.parent is node.parent and ancestor.label == node.label
            for ancestor in main_node.ancestors()
        )

    def _is_furniture(self, node: Node) -> bool:
        """Return whether `node` is a menu, or has a boilerplate-like name and mostly linked or repeated text."""
        if node.is_suspect:
            unique_lines = (
                line
                for line in node.walk()
                if line.text and self.slots[line].lines[line.text] < _LEAST_PAGES
            )
            return 2 * sum(line.size - line.linked for line in unique_lines) < node.size
        return node.linked > _MENU_RATIO * node.size and node.tag not in _NON_MENU_TAGS

    def _content(self, node: Node, main_node: Node) -> Iterator[Node]:
        if cells := _get_data_table_lines(node):
            slot = self.slots[node]
            if slot.tables[tuple(cell.text for cell in cells)] < max(
                _LEAST_PAGES, _CONSTANT_SHARE * slot.pages
            ):
                yield from cells
            return
        if node.text and not self.is_template(node):
            yield node
        for child in node.children:
            if not (self._is_furniture(child) or self._is_comment(child, main_node)):
                yield from self._content(child, main_node)

    def main_text(self) -> str:
        main_node = max(self.slots, key=lambda node: self.slots[node].usual_prose)
        lines = [
            line
            for node in self._article(main_node)
            for line in self._content(node, main_node)
        ]
        if lines and lines[0].parent.tag != "h1":
            # A byline and a date may separate the headline from the body.
            preceding_lines = self.lines[: self.lines.index(lines[0])][-3:]
            headlines = (
                line
                for line in preceding_lines
                if line.parent.tag == "h1" and not line.linked
            )
            lines[:0] = [line for line in headlines if not self.is_template(line)][-1:]
        return "\n".join(line.text for line in lines)


def extract_cohort(htmls: list[str]) -> list[str]:
    """Return the main text of each page in a cohort from a single host."""
    wrapper = Slot("#page")
    pages = {html: _Page(html, wrapper) for html in sorted(set(htmls))}
    # Deduplicate so that an article served at several URLs is not mistaken for template text.
    by_title = {page.title: page for page in pages.values()}
    unique_pages = [
        page
        for page in pages.values()
        if page is by_title[page.title] or not page.repeats(by_title[page.title])
    ]
    for page in unique_pages:
        page.vote()
    for page in unique_pages:
        page.weigh()
    texts = {html: page.main_text() for html, page in pages.items()}
    return [texts[html] for html in htmls]


def extract_main_text(
    pages: DataFrame, cohort_pages: int = 128, cohort_bytes: int = 2**22
) -> DataFrame:
    """Return `page_id`, `url` and the article `text` for each row of `pages` (`page_id`, `url`, `html`).

    Character references are decoded, whitespace within a block is collapsed, and blocks and line breaks are
    delimited by newlines. A cohort is limited to roughly `cohort_pages` pages and `cohort_bytes` bytes, unless the
    byte limit would leave it under eight pages. Very long pages are not truncated, and their runtime is quadratic in
    the number of distinct siblings. If two slots tie on prose score, the one aligned first is selected.

    A page with no host, or the only page of its host, is extracted from its own markup alone. Null or malformed HTML
    does not raise, and a page without an article yields an empty string. Duplicate rows are preserved, empty input
    gives empty output, and other columns are ignored.
    """

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        split_groups = (
            split_batches_by_bytes(group, "html", 4 * cohort_bytes)
            for group in iter_groups(batches, "cohort")
        )
        for cohort in (
            batch
            for group in split_groups
            for batch in coalesce_batches(group, 2 * _MIN_COHORT_SIZE)
        ):
            htmls = [
                html.decode(errors="replace")
                for html in cohort["html"].cast(pa.binary()).to_pylist()
            ]
            yield cohort.select(["page_id", "url"]).append_column(
                "text", pa.array(extract_cohort(htmls))
            )

    input_df = pages.select(
        "page_id", "url", F.coalesce("html", F.lit("")).alias("html")
    )
    url_host = F.nullif(F.lower(F.regexp_extract("url", _HOST_PATTERN, 1)), F.lit(""))
    with_host = input_df.withColumn(
        "host", F.coalesce(url_host, F.hex(F.xxhash64("page_id", "html")))
    )
    n_by_bytes = F.least(
        F.sum(F.octet_length("html")) / cohort_bytes,
        F.floor(F.count("*") / _MIN_COHORT_SIZE),
    )
    n_cohorts = F.ceil(F.greatest(F.count("*") / cohort_pages, n_by_bytes))
    large_hosts = materialize(
        with_host.groupBy("host").agg(n_cohorts.alias("cohorts")).filter("cohorts > 1")
    )
    cohort_expr = (
        "xxhash64(host, pmod(xxhash64(page_id, url, html), cohorts)) AS cohort"
    )
    partitioned = (
        lookup_join(with_host, large_hosts, "host", "left")
        .selectExpr(*input_df.columns, cohort_expr)
        .repartition("cohort")
    )
    return partitioned.sortWithinPartitions("cohort").mapInArrow(
        extract_partition, f"{input_df.drop('html').schema.toDDL()}, text string"
    )
