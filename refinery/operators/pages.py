"""Document files → page rows, and bibliography cutting on those pages.

A readable file is UTF-8 text whose pages are separated by form feeds. A page's
text is stripped of surrounding whitespace; blank pages give no row but still
count in ``total_pages``, so page numbers keep their gaps. Files that yield no
page (empty, not UTF-8, or all blank) go to a quarantine with the reason.

Extraction runs where the file's bytes are: decoding, validation and splitting
are JVM expressions over the file row, so no file passes through the driver.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refinery.functions.pdf import page_texts
from refinery.functions.text import WHITESPACE_CLASS, rstrip_ws, strip_ws

PAGE_SEPARATOR = "\f"
# Heading lines that open a bibliography, compared after trimming and lower-casing.
BIBLIOGRAPHY_HEADINGS = ("references", "bibliography")


def run_timestamp() -> str:
    """One ISO-8601 UTC text for a run, fixed on the driver."""
    return _dt.datetime.now(_dt.timezone.utc).isoformat()


def select_folder_files(listing: DataFrame, folder: str, suffix: str = ".pdf") -> DataFrame:
    """Files directly in ``folder`` (not subfolders) whose name ends in ``suffix`` (case-sensitive)."""
    prefix = folder.rstrip("/") + "/"
    rest = F.substring(F.col("path"), len(prefix) + 1, 1 << 30)
    keep = F.col("path").startswith(prefix) & ~rest.contains("/") & rest.endswith(suffix)
    return listing.where(keep).withColumn("filename", rest)


def classify_files(files: DataFrame) -> DataFrame:
    """Add ``status`` (empty, unreadable, blank, readable), ``text``, ``pages`` and ``total_pages``.

    ``pages`` holds every form-feed piece, blank ones included. An empty file is
    valid UTF-8 with one empty piece; it is reported as ``empty``.
    """
    as_text = F.col("content").cast("string")
    valid = F.expr("is_valid_utf8(cast(content as string))")
    decoded = files.select(
        "path", "filename", "length", "modified_at",
        F.when(F.col("length") == 0, F.lit("empty"))
        .when(~valid, F.lit("unreadable"))
        .alias("_status"),
        F.when(valid, as_text).alias("text"),
    )
    pages = F.split(F.col("text"), PAGE_SEPARATOR, -1)
    # The form feed is whitespace, so a file is blank when it has no non-whitespace character at all.
    has_word = F.col("text").rlike("[^" + WHITESPACE_CLASS[1:])
    return decoded.select(
        "path", "filename", "length", "modified_at", "text",
        F.coalesce(F.col("_status"), F.when(~has_word, F.lit("blank")), F.lit("readable")).alias("status"),
        F.when(F.col("text").isNotNull(), pages).alias("pages"),
        F.when(F.col("text").isNotNull(), F.size(pages)).alias("total_pages"),
    )


def quarantine(classified: DataFrame) -> DataFrame:
    """Files that give no page row, with the reason."""
    return classified.where(F.col("status") != "readable").select(
        "path", "filename", "length", F.col("status").alias("reason")
    )


def page_rows(
    classified: DataFrame,
    ingestion_ts: str | None = None,
    spread: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """One row per non-blank page: filename, page_number, total_pages, raw_text, char_count, ingestion_ts.

    ``spread`` may repartition the raw pages before the per-page work, so one
    large file does not keep a single task busy.
    """
    ts = ingestion_ts or run_timestamp()
    raw = classified.where(F.col("status") == "readable").select(
        "filename", "total_pages", F.posexplode("pages").alias("pos", "page")
    )
    if spread is not None:
        raw = spread(raw)
    stripped = raw.select(
        "filename",
        (F.col("pos") + 1).cast("int").alias("page_number"),
        F.col("total_pages").cast("int").alias("total_pages"),
        strip_ws(F.col("page")).alias("raw_text"),
    )
    return stripped.where(F.length("raw_text") > 0).select(
        "filename", "page_number", "total_pages", "raw_text",
        F.length("raw_text").cast("int").alias("char_count"),
        F.lit(ts).alias("ingestion_ts"),
    )


def heading_line_numbers(text: Column, headings: tuple[str, ...] = BIBLIOGRAPHY_HEADINGS) -> Column:
    """1-based numbers of the lines of ``text`` that are bibliography headings.

    The text is split once; each line is tested in a single indexed pass.
    """
    marked = F.transform(
        F.split(text, "\n", -1),
        lambda line, i: F.when(F.lower(strip_ws(line)).isin(*headings), i + 1),
    )
    return F.filter(marked, lambda i: i.isNotNull())


def locate_bibliography(pages: DataFrame, headings: tuple[str, ...] = BIBLIOGRAPHY_HEADINGS) -> DataFrame:
    """Per file with a heading line: the page and line of its last one."""
    per_page = pages.select(
        "filename", "page_number", F.array_max(heading_line_numbers(F.col("raw_text"), headings)).alias("line")
    ).where(F.col("line").isNotNull())
    last = per_page.groupBy("filename").agg(F.max(F.struct("page_number", "line")).alias("h"))
    return last.select(
        "filename", F.col("h.page_number").alias("heading_page"), F.col("h.line").alias("heading_line")
    )


def _cut(pages: DataFrame, headings: tuple[str, ...]) -> DataFrame:
    """Pages with the file's last heading (window over the file's pages) and the text kept after cutting.

    One pass over the pages: the window needs the pages of a file together,
    and a file's pages come from one file row, so the group is bounded by the
    largest file.
    """
    line = F.array_max(heading_line_numbers(F.col("raw_text"), headings))
    marked = pages.withColumn("_line", line)
    last = F.max(F.when(F.col("_line").isNotNull(), F.struct("page_number", "_line"))).over(
        Window.partitionBy("filename")
    )
    joined = marked.withColumn("_h", last).select(
        *pages.columns,
        F.col("_h.page_number").alias("heading_page"),
        F.col("_h._line").alias("heading_line"),
    )
    lines = F.split(F.col("raw_text"), "\n", -1)
    before = rstrip_ws(F.array_join(F.slice(lines, 1, F.col("heading_line") - 1), "\n"))
    new_text = (
        F.when(F.col("heading_page").isNull() | (F.col("page_number") < F.col("heading_page")), F.col("raw_text"))
        .when(F.col("page_number") == F.col("heading_page"), before)
    )
    return joined.withColumn("cut_text", new_text)


def strip_bibliography(pages: DataFrame, headings: tuple[str, ...] = BIBLIOGRAPHY_HEADINGS) -> DataFrame:
    """Drop each file's last bibliography heading line and everything after it."""
    cut = _cut(pages, headings)
    return cut.where(F.length("cut_text") > 0).select(
        "filename", "page_number", "total_pages",
        F.col("cut_text").alias("raw_text"),
        F.length("cut_text").cast("int").alias("char_count"),
        "ingestion_ts",
    )


def bibliography_report(pages: DataFrame, headings: tuple[str, ...] = BIBLIOGRAPHY_HEADINGS) -> DataFrame:
    """Per file with a heading: where the bibliography starts, pages dropped and characters removed."""
    cut = _cut(pages, headings).where(F.col("heading_page").isNotNull())
    kept = F.length("cut_text") > 0
    return cut.groupBy("filename").agg(
        F.first("heading_page").alias("heading_page"),
        F.first("heading_line").alias("heading_line"),
        F.count_if(~F.coalesce(kept, F.lit(False))).alias("pages_dropped"),
        (F.sum("char_count") - F.sum(F.when(kept, F.length("cut_text")).otherwise(0))).alias("chars_removed"),
    ).select(
        "filename", F.col("heading_page").cast("int"), F.col("heading_line").cast("int"),
        F.col("pages_dropped").cast("int"), F.col("chars_removed").cast("long"),
    )


__all__ = [
    "BIBLIOGRAPHY_HEADINGS", "WHITESPACE_CLASS", "bibliography_report", "classify_files", "locate_bibliography",
    "page_rows", "quarantine", "run_timestamp", "select_folder_files", "strip_bibliography",
]


def cut_file_pages(
    classified: DataFrame,
    ingestion_ts: str | None = None,
    headings: tuple[str, ...] = BIBLIOGRAPHY_HEADINGS,
) -> DataFrame:
    """Page rows of readable files with the bibliography already located, from each file's own row.

    Adds ``heading_page``/``heading_line`` (the file's last heading line, NULL when
    none) and ``cut_text`` (the page text left after cutting; NULL or empty when
    the page is dropped). The heading is found with array functions over the
    file's pages, so no shuffle or window regroups the pages.
    """
    ts = ingestion_ts or run_timestamp()
    readable = classified.where(F.col("status") == "readable")
    located = readable.select(
        "filename",
        "total_pages",
        F.transform(
            F.col("pages"),
            lambda p, i: F.struct(
                (i + 1).alias("page_number"),
                strip_ws(p).alias("raw_text"),
            ),
        ).alias("ps"),
    )
    marks = F.filter(
        F.transform(
            F.col("ps"),
            lambda p: F.struct(
                p["page_number"].alias("page_number"),
                F.array_max(heading_line_numbers(p["raw_text"], headings)).alias("line"),
            ),
        ),
        lambda m: m["line"].isNotNull(),
    )
    with_heading = located.select("filename", "total_pages", "ps", F.array_max(marks).alias("h"))
    rows = with_heading.select(
        "filename",
        F.col("total_pages").cast("int").alias("total_pages"),
        F.col("h.page_number").alias("heading_page"),
        F.col("h.line").alias("heading_line"),
        F.inline("ps"),
    ).where(F.length("raw_text") > 0)
    lines = F.split(F.col("raw_text"), "\n", -1)
    before = rstrip_ws(F.array_join(F.slice(lines, 1, F.col("heading_line") - 1), "\n"))
    cut = (
        F.when(F.col("heading_page").isNull() | (F.col("page_number") < F.col("heading_page")), F.col("raw_text"))
        .when(F.col("page_number") == F.col("heading_page"), before)
    )
    return rows.select(
        "filename", F.col("page_number").cast("int").alias("page_number"), "total_pages", "raw_text",
        F.length("raw_text").cast("int").alias("char_count"), F.lit(ts).alias("ingestion_ts"),
        "heading_page", "heading_line", cut.alias("cut_text"),
    )


def strip_bibliography_files(classified: DataFrame, ingestion_ts: str | None = None,
                             headings: tuple[str, ...] = BIBLIOGRAPHY_HEADINGS) -> DataFrame:
    """Pages with each file's bibliography removed, computed from the file rows (no regrouping)."""
    cut = cut_file_pages(classified, ingestion_ts, headings)
    return cut.where(F.length("cut_text") > 0).select(
        "filename", "page_number", "total_pages", F.col("cut_text").alias("raw_text"),
        F.length("cut_text").cast("int").alias("char_count"), "ingestion_ts",
    )


def bibliography_report_files(classified: DataFrame, headings: tuple[str, ...] = BIBLIOGRAPHY_HEADINGS) -> DataFrame:
    """Per file with a heading: where the bibliography starts, pages dropped, characters removed.

    Grouped by file after a map-side partial aggregation, so a file's pages never
    travel together.
    """
    cut = cut_file_pages(classified, "", headings).where(F.col("heading_page").isNotNull())
    kept = F.coalesce(F.length("cut_text") > 0, F.lit(False))
    return cut.groupBy("filename", "heading_page", "heading_line").agg(
        F.count_if(~kept).alias("pages_dropped"),
        (F.sum("char_count") - F.sum(F.when(kept, F.length("cut_text")).otherwise(0))).alias("chars_removed"),
    ).select(
        "filename", F.col("heading_page").cast("int"), F.col("heading_line").cast("int"),
        F.col("pages_dropped").cast("int"), F.col("chars_removed").cast("long"),
    )


# ── binary document formats ────────────────────────────────────────────────

CLASSIFIED_DDL = (
    "path string, filename string, length long, modified_at timestamp, text string, status string, "
    "pages array<string>, total_pages int"
)


class PdfExtractor:
    """Page texts of plain PDF files (see :mod:`refinery.functions.pdf`)."""

    name = "pdf"

    def pages(self, data: bytes) -> list[str]:
        return page_texts(data)


def classify_with_extractor(files: DataFrame, extractor=PdfExtractor()) -> DataFrame:
    """Like :func:`classify_files`, but pages come from ``extractor.pages(bytes)`` run on the executors.

    A file the extractor cannot read is quarantined as unreadable instead of
    failing the run. Only each file's own bytes are in memory at a time.
    """
    import pandas as pd

    def extract(batches):
        for pdf in batches:
            out = []
            for r in pdf.itertuples(index=False):
                status, pages_ = None, None
                if r.length == 0:
                    status = "empty"
                else:
                    try:
                        pages_ = [str(p) for p in extractor.pages(bytes(r.content))]
                    except Exception:
                        status = "unreadable"
                if status is None:
                    status = "readable" if any(p.strip() for p in pages_) else "blank"
                out.append((r.path, r.filename, r.length, r.modified_at, None, status, pages_,
                            None if pages_ is None else len(pages_)))
            yield pd.DataFrame(out, columns=[c.split()[0] for c in CLASSIFIED_DDL.split(", ")])

    cols = files.select("path", "filename", "length", "modified_at", "content")
    return cols.mapInPandas(extract, CLASSIFIED_DDL)
