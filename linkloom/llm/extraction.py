"""Extract the main text of web pages with a conditional random field over their leaf blocks.

Each block is classified as article or boilerplate using features from its text and its ancestors' tags. Neighbouring
blocks tend to share a label, and the Viterbi algorithm finds the best label sequence for the whole page.
"""

from difflib import SequenceMatcher
from itertools import compress

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8, xxhash64
from pyspark.sql.pandas.types import from_arrow_type

from linkloom.llm.batches import map_texts
from linkloom.llm.block_features import extract_block_features
from linkloom.llm.crf import ChainModel, LabelledChains
from linkloom.llm.html_blocks import Page
from linkloom.shipping import ship_library

MAX_TRAINING_PAGES = 2000

_EXAMPLE_TYPE = pa.list_(
    pa.struct(
        {"features": pa.list_(pa.string()), "step": pa.string(), "label": pa.bool_()}
    )
)


def train_extractor(
    training_df: DataFrame,
    html_col: str = "html",
    text_col: str = "main_text",
    max_pages: int = MAX_TRAINING_PAGES,
) -> ChainModel:
    """Train an extraction model on pages and their main texts, formatted with one line per block.

    At most ``max_pages`` pages are used, sampled by a hash of their HTML and main text. Rows with a null in either
    are ignored, and an empty main text marks a page with no article. Without training data, the model extracts
    nothing. Use ``generate_starter_pages`` if no labelled pages are available.
    """
    spark = training_df.sparkSession
    ship_library(spark)

    @arrow_udf(from_arrow_type(_EXAMPLE_TYPE))
    def build_examples(pages: pa.Array, main_texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_label_blocks, pages.to_pylist(), main_texts.to_pylist()), _EXAMPLE_TYPE
        )

    pages = training_df.select(
        make_valid_utf8(html_col).alias("html"),
        make_valid_utf8(text_col).alias("main_text"),
    )
    sample = (
        pages.dropna()
        .withColumn("lot", xxhash64("html", "main_text"))
        .orderBy("lot")
        .limit(max_pages)
    )
    repartitioned = sample.repartition(
        min(spark.sparkContext.defaultParallelism, max_pages // 100 + 1)
    )
    chains = (
        repartitioned.select("lot", build_examples("html", "main_text").alias("blocks"))
        .toArrow()
        .sort_by("lot")["blocks"]
    )
    blocks = pc.list_flatten(chains).combine_chunks()
    if not len(blocks):
        return ChainModel({}, {})
    features, steps, labels = (
        column.to_numpy(zero_copy_only=False) for column in blocks.flatten()
    )
    return LabelledChains(
        features, steps, labels, pc.list_value_length(chains).to_pylist()
    ).fit()


def main_text(html: Column | str, model: ChainModel) -> Column:
    """Return a column with each page's article text, one line per block in document order.

    Pages may have any length or nesting depth. Character references are decoded, and whitespace within a block is
    collapsed to a single space. A page that is null, empty or has no article yields the empty string, and blocks
    with tied scores are excluded. As a column expression, it gives duplicate rows the same result, leaves other
    columns unchanged, and yields no rows for empty input.
    """
    return map_texts(
        html,
        lambda pages: pa.array(
            [extract_main_text(page, model) for page in pages.to_pylist()]
        ),
        pa.string(),
    )


def extract_main_text(html: str, model: ChainModel) -> str:
    """Extract the main text of a single page."""
    page = Page(html)
    return "\n".join(
        block.text
        for block in compress(page.blocks, model.decode(*extract_block_features(page)))
    )


def _label_blocks(html: str, article: str) -> list[tuple[list[str], str, bool]]:
    page = Page(html)
    lines = [" ".join(line.split()) for line in article.split("\n")]
    labels = [False] * len(page.blocks)
    matcher = SequenceMatcher(
        None, [block.text for block in page.blocks], lines, autojunk=False
    )
    for start, _, size in matcher.get_matching_blocks():
        labels[start : start + size] = [True] * size
    return list(zip(*extract_block_features(page), labels, strict=True))
