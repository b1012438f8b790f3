"""Fill-in-the-middle examples (Bavarian et al., 2022) on piece tables.

A document starts as one descriptor over its text. Two cuts split that into prefix, middle and suffix, and three
more descriptors point into a buffer of sentinels. A form is a permutation of these six, which moves the middle to
the end, so that a model that writes from left to right learns to fill gaps. The sentinels in an example give the six
descriptors again, and the inverse permutation restores the document. Nothing is shuffled.
"""

from dataclasses import dataclass
from itertools import accumulate, permutations, product
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat_ws,
    conv,
    get,
    greatest,
    least,
    left,
    lit,
    nvl,
    octet_length,
    raise_error,
    replace,
    sha2,
    substring,
    substring_index,
    when,
)

from trialmart.functions.lists import evaluate_once
from trialmart.llm import piece_table
from trialmart.llm.piece_table import make_descriptor, invert_permutation, permute
from trialmart.operators.rows import with_column_evaluated_once

PLAIN_FORMAT = "plain"

_TEXT, _SENTINELS = range(2)
_PREFIX, _MIDDLE, _SUFFIX, _PREFIX_MARK, _MIDDLE_MARK, _SUFFIX_MARK = range(6)
_FIM_FORMATS = {
    "psm": (_PREFIX_MARK, _PREFIX, _SUFFIX_MARK, _SUFFIX, _MIDDLE_MARK, _MIDDLE),
    "spm": (_SUFFIX_MARK, _SUFFIX, _PREFIX_MARK, _PREFIX, _MIDDLE_MARK, _MIDDLE),
}


@dataclass(frozen=True)
class Infilling:
    """Between which `unit`s texts are cut, what percentage is rearranged, and what percentage of those suffix first.

    The `sentinels` announce prefix, middle and suffix. None may overlap another or itself, so that no text beside
    one can complete a false one.
    """

    unit: Literal["lines", "characters"] = "lines"
    percent: int = 50
    spm_percent: int = 50
    seed: int = 0
    sentinels: tuple[str, str, str] = ("<P>", "<M>", "<S>")

    def __post_init__(self) -> None:
        if self.unit not in ("lines", "characters") or not (
            0 <= self.percent <= 100 and 0 <= self.spm_percent <= 100
        ):
            raise ValueError(
                "need the unit 'lines' or 'characters', and percentages from 0 to 100"
            )
        overlaps = (
            b.startswith(a[at:])
            for a, b in product(self.sentinels, repeat=2)
            for at in range(1, len(a))
        )
        if (
            len(self.sentinels) != 3
            or any(a in b for a, b in permutations(self.sentinels, 2))
            or any(overlaps)
        ):
            raise ValueError(
                "need three sentinels that neither contain nor overlap one another"
            )

    @property
    def marks(self) -> dict[int, bytes]:
        return dict(
            zip(
                (_PREFIX_MARK, _MIDDLE_MARK, _SUFFIX_MARK),
                map(str.encode, self.sentinels),
            )
        )


def _derive_random_values(seed: int) -> dict[str, Column]:
    """Four 32-bit numbers that depend on the seed and the document's id alone."""
    digest = sha2(concat_ws("", lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    names = ("cut_draw", "other_cut_draw", "use_draw", "form_draw")
    return {
        name: conv(substring(digest, 8 * n + 1, 8), 16, 10).cast("long")
        for n, name in enumerate(names)
    }


def _count_units(text: Column, unit: str) -> Column:
    if unit == "characters":
        return F.length(text)
    breaks = octet_length(text) - octet_length(replace(text, lit("\n")))
    return breaks + ((text != "") & ~text.endswith("\n")).cast("int")


def _prefix_byte_length(units: Column, text: Column, unit: str) -> Column:
    if unit == "characters":
        return octet_length(left(text, units))
    before_break = octet_length(
        call_function("substring_index", text, lit("\n"), units)
    )
    return when(units == 0, 0).otherwise(least(before_break + 1, octet_length(text)))


def _select_by_format(tables: dict[str, Column], plain: Column) -> Column:
    unknown = raise_error(concat_ws(" ", lit("unknown form"), "form"))
    cases = [
        when(col("form") == form, table)
        for form, table in {PLAIN_FORMAT: plain, **tables}.items()
    ]
    return coalesce(*cases, unknown)


def build_piece_tables(docs: DataFrame, settings: Infilling) -> DataFrame:
    """The piece table of the example of each of `docs` (`doc_id`, `text`), as `buffers` and `pieces`.

    Beside them stand `doc_id`, the text's number `n` of units, the `form` (`plain`, `psm` or `spm`), and the code
    points in prefix and middle, `prefix_chars` and `middle_chars`, which are null if it is plain. A line includes its
    line feed. Equal cuts give an empty middle.

    A text that is empty or null, or holds a sentinel, stays plain. Cuts and form follow from the seed and the id, so
    repeated rows give equal examples; a null id draws like an id without characters.
    """
    text, marks = col("text"), settings.marks
    drawn = docs.select("doc_id", nvl("text", lit("")).alias("text")).withColumns(
        {
            "n": _count_units(text, settings.unit).cast("long"),
            **_derive_random_values(settings.seed),
        }
    )
    stays = (text == "") | (col("use_draw") % 100 >= settings.percent)
    for sentinel in settings.sentinels:
        stays |= text.contains(sentinel)
    cuts = [
        (col(draw) % (col("n") + 1)).cast("int")
        for draw in ("cut_draw", "other_cut_draw")
    ]
    decided = drawn.withColumns(
        {
            "form": when(stays, PLAIN_FORMAT)
            .when(col("form_draw") % 100 < settings.spm_percent, "spm")
            .otherwise("psm"),
            "prefix_end": _prefix_byte_length(least(*cuts), text, settings.unit),
            "middle_end": _prefix_byte_length(greatest(*cuts), text, settings.unit),
            "buffers": array(text.cast("binary"), lit(b"".join(marks.values()))),
        }
    )

    whole = make_descriptor(_TEXT, 0, octet_length(text))
    sizes = list(map(len, marks.values()))
    parts = piece_table.split(whole, [col("prefix_end"), col("middle_end")])
    signs = [
        make_descriptor(_SENTINELS, start, size)
        for start, size in zip(accumulate(sizes, initial=0), sizes)
    ]
    tables = {
        form: permute(array(*parts, *signs), order)
        for form, order in _FIM_FORMATS.items()
    }

    def code_points(part: int) -> Column:
        length = F.length(
            piece_table.content(col("buffers"), parts[part]).cast("string")
        )
        return when(col("form") != PLAIN_FORMAT, length).cast("long")

    lengths = code_points(_PREFIX).alias("prefix_chars"), code_points(_MIDDLE).alias(
        "middle_chars"
    )
    return decided.select(
        "doc_id",
        "n",
        "form",
        *lengths,
        "buffers",
        _select_by_format(tables, array(whole)).alias("pieces"),
    )


def _parse_piece_descriptors(
    text: Column, mark_starts: Column, order: tuple[int, ...], settings: Infilling
) -> Column:
    """The six descriptors of an example over its own text, in the order in which they stand there."""
    marks, size = order[::2], octet_length(text)
    starts = [get(mark_starts, mark - _PREFIX_MARK) for mark in marks]
    ends = [start + len(settings.marks[mark]) for start, mark in zip(starts, marks)]
    pieces = piece_table.split(
        make_descriptor(_TEXT, 0, size),
        [ends[0], starts[1], ends[1], starts[2], ends[2]],
    )
    in_order = (starts[0] == 0) & (ends[1] <= starts[2]) & (ends[2] <= size)
    return when(in_order, array(*pieces)).otherwise(
        raise_error("an example lacks the sentinels of its form")
    )


def _restore_piece_table(settings: Infilling) -> tuple[Column, Column]:
    """The buffers and pieces of the document behind an example, from nothing but its `text` and its `form`."""
    text = nvl("text", lit(""))

    def pieces(mark_starts: Column) -> Column:
        tables = {
            form: permute(
                _parse_piece_descriptors(text, mark_starts, order, settings),
                invert_permutation(order)[:_PREFIX_MARK],
            )
            for form, order in _FIM_FORMATS.items()
        }
        return _select_by_format(
            tables, array(make_descriptor(_TEXT, 0, octet_length(text)))
        )

    found = array(
        *(
            octet_length(substring_index(text, sentinel, 1))
            for sentinel in settings.sentinels
        )
    )
    return array(text.cast("binary")), evaluate_once(found, pieces)


def _render_text(tables: DataFrame) -> DataFrame:
    text = piece_table.render(col("buffers"), col("pieces"))
    return with_column_evaluated_once(tables, "text", text).drop("buffers", "pieces")


def make_examples(docs: DataFrame, settings: Infilling) -> DataFrame:
    """The training `text` of each document, with the other columns that `arrange` describes."""
    return _render_text(build_piece_tables(docs, settings))


def restore_documents(examples: DataFrame, settings: Infilling) -> DataFrame:
    """The `examples` (`form`, `text`), with all their columns, and the exact original as their `text`.

    A null text comes back empty. One that lacks the sentinels of its form is an error.
    """
    return examples.withColumn(
        "text", piece_table.render(*_restore_piece_table(settings))
    )


def compute_round_trip_digests(docs: DataFrame, settings: Infilling) -> DataFrame:
    """Describe each example by its `output_sha256`, and by the `restored_sha256` of the text rebuilt from it."""
    hashed = build_piece_tables(docs, settings).withColumn(
        "output_sha256", piece_table.sha256(col("buffers"), col("pieces"))
    )
    return (
        _render_text(hashed)
        .withColumn(
            "restored_sha256", piece_table.sha256(*_restore_piece_table(settings))
        )
        .drop("text")
    )
