"""Split manuals into chunks, in a single pass over each document and without a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamesift.functions.logic import build_struct
from gamesift.functions.text import regexp_extract_or_null, trimmed


def split_markdown_sections(manuals: DataFrame) -> DataFrame:
    """Return one row per non-empty section. A section starts at each line that begins with '#'."""
    sections = F.filter(
        F.split("body", r"\n(?=#)"), lambda section: trimmed(section) != ""
    )
    heading = F.when(
        F.col("section").startswith("#"), F.substring_index("section", "\n", 1)
    )
    return manuals.select(
        "document_id",
        "file_name",
        F.posexplode(sections).alias("section_index", "section"),
    ).select(
        "document_id",
        "section_index",
        F.concat(
            F.replace("file_name", F.lit(".md")), F.lit("_"), "section_index"
        ).alias("chunk_id"),
        F.coalesce(trimmed(F.ltrim(heading, F.lit("#"))), F.lit("Introduction")).alias(
            "title"
        ),
        F.coalesce(F.length(F.regexp_extract(heading, "#*", 0)), F.lit(0)).alias(
            "heading_level"
        ),
        trimmed("section").alias("content"),
        F.col("file_name").alias("source"),
    )


def split_overlapping_chunks(
    manuals: DataFrame, size: int = 1000, overlap: int = 200
) -> DataFrame:
    """Return one row per non-empty chunk of at most `size` characters, with a stride of `size - overlap`.

    If the text continues past a chunk, the chunk is truncated at its last paragraph break, or else its last sentence
    boundary. The boundary must lie within the overlap, so no text is lost between chunks.
    """
    if not 0 <= overlap < size:
        raise ValueError("the overlap must be at least 0 and smaller than the size")
    stride = size - overlap
    # Each match advances by the stride and captures one extra character to detect whether the text continues.
    windows = F.regexp_extract_all(
        "body", F.lit(rf"(?s)(?=(.{{1,{size + 1}}}+)).{{1,{stride}}}+"), 1
    )

    def build_chunk(window: Column, index: Column) -> Column:
        full_chunk = F.substring(window, 1, size)
        paragraph_chunk = regexp_extract_or_null(
            full_chunk, rf"(?s)\A(.{{{stride},}})\n\n"
        )
        sentence_chunk = regexp_extract_or_null(
            full_chunk, rf"(?s)\A(.{{{stride - 1},}}\.) "
        )
        text = F.when(
            F.length(window) > size,
            F.coalesce(paragraph_chunk, sentence_chunk, full_chunk),
        ).otherwise(window)
        return build_struct(start_offset=index * stride, chunk_text=trimmed(text))

    chunks = F.filter(
        F.transform(windows, build_chunk), lambda chunk: chunk["chunk_text"] != ""
    )
    chunks_df = manuals.select(
        "document_id", F.posexplode(chunks).alias("chunk_index", "chunk")
    )
    return chunks_df.select("document_id", "chunk_index", "chunk.*")
