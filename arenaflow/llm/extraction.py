"""Main text of web pages, by boosted trees over page elements and a decoding of the whole tree."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.llm.common import map_batches, table
from arenaflow.llm.dom import INLINE, Page
from arenaflow.llm.layouts import labelled_pages

TRAINING_PAGES = 400


class Trees:
    """Boosted regression trees as arrays, for scoring many rows at once inside a task."""

    def __init__(self, model):
        self.trees, self.depth = [], 0
        for tree, weight in zip(model.trees, model.treeWeights):
            nodes: list[tuple[int, float, int, int, float]] = []
            self._add(tree._call_java("rootNode"), nodes, weight)
            self.depth = max(self.depth, tree.depth)
            self.trees.append([np.array(c) for c in zip(*nodes)])

    def _add(self, node, nodes: list, weight: float) -> int:
        at = len(nodes)
        nodes.append((0, np.inf, at, at, node.prediction() * weight))
        if node.getClass().getSimpleName() == "InternalNode":
            split = node.split()
            left = self._add(node.leftChild(), nodes, weight)
            right = self._add(node.rightChild(), nodes, weight)
            nodes[at] = (split.featureIndex(), split.threshold(), left, right, 0.0)
        return at

    def margin(self, rows: np.ndarray) -> np.ndarray:
        """Half the log odds that a row is of the positive class."""
        total, each = np.zeros(len(rows)), np.arange(len(rows))
        for feature, threshold, left, right, value in self.trees:
            at = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                at = np.where(rows[each, feature[at]] <= threshold[at], left[at], right[at])
            total += value[at]
        return total


@lru_cache(maxsize=1)
def trained(spark: SparkSession, pages: int = TRAINING_PAGES) -> Trees:
    """Boosted trees that tell elements with main text in them from others, fitted on made-up pages."""
    rows = []
    for html in labelled_pages(pages):
        page = Page(html)
        holds = [False] * len(page.elements)
        number = {id(e): i for i, e in enumerate(page.elements)}
        for i, e in enumerate(page.elements):
            if any(k == "keep" for k, _ in e.attrs) or e.parent and e.parent.attrs and "kept" in dict(e.parent.attrs):
                e.attrs = [*e.attrs, ("kept", "")]  # all that lies inside main text belongs to it
                up = e
                while up and not holds[number[id(up)]]:
                    holds[number[id(up)]] = True
                    up = up.parent
        rows += [(float(h), f) for h, f, e in zip(holds, page.features(), page.elements) if e.chars]
    data = spark.createDataFrame(rows, "label double, row array<double>").select("label", array_to_vector("row").alias("features")).coalesce(4).cache()
    model = GBTClassifier(maxIter=20, maxDepth=5, stepSize=0.3, seed=1).fit(data)
    data.unpersist()
    return Trees(model)


def main_text(page: Page, margin: np.ndarray) -> str:
    """Text of the likeliest consistent choice of elements.

    An element can only be chosen if its parent is, so a menu's items go with the menu, and an article's
    ancestors stay with the article. Inline elements, such as bold words, go with their parent. From the
    leaves up, each subtree takes the better of two values: dropped as a whole, or kept with the best
    choice for each child.
    """
    keep = -np.logaddexp(0, -2 * margin)
    drop = -np.logaddexp(0, 2 * margin)
    with_it, without = keep.tolist(), drop.tolist()
    for i in range(len(page.elements) - 1, -1, -1):
        for c in page.elements[i].children:
            with_it[i] += with_it[c] if page.elements[c].tag in INLINE else max(with_it[c], without[c])
            without[i] += without[c]
    chosen = [False] * len(page.elements)
    chosen[0] = True
    for i, e in enumerate(page.elements):
        if chosen[i]:
            for c in e.children:
                chosen[c] = with_it[c] > without[c] or page.elements[c].tag in INLINE
    return " ".join("".join(" " if i is None else text for i, text in page.text if i is None or chosen[i]).split())


def extract(pages: DataFrame, trees: Trees) -> DataFrame:
    """Main text of each row of pages(page_id, url, html), as (page_id, url, text).

    Menus, headers, footers, sidebars, notices, adverts, forms and reader comments are left out by the
    trees' judgement, and scripts, styles and titles always. Character references are decoded; blocks
    and runs of white space are parted by one space. Broken and unclosed markup is read as a browser
    would. A null or empty html gives an empty text.
    """
    source = pages.select("page_id", "url", "html")

    def run(batches):
        for batch in (b.slice(i, 200) for b in batches for i in range(0, b.num_rows, 200)):
            parsed = [Page(h or "") for h in batch.column(2).to_pylist()]
            margins = trees.margin(np.array([f for p in parsed for f in p.features()]))
            ends = np.cumsum([0, *(len(p.elements) for p in parsed)])
            texts = [main_text(p, margins[a:b]) for p, a, b in zip(parsed, ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    kinds = {f.name: f.dataType.simpleString() for f in source.schema}
    return map_batches(source, run, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page, with its length in characters."""
    return extract(table(spark, folder, "pages"), trained(spark)).withColumn("n_chars", F.length("text").cast("long"))
