"""Preference pairs as one shared prompt and two masked completions.

A chosen and a rejected conversation usually open with the same turns. The longest
common run of first turns becomes the prompt and is rendered once; the turns after it
become the two completions. In a completion only what the assistant writes is learned:
the mask is 1 for its tokens and for the end of its turn, 0 for everything else.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

LEARNED_ROLE = "assistant"
END_OF_TURN = 50256


def conversations_from_turns(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with its ``turns`` (``role``, ``text``) in order.

    Copies of a row count once. Turns without a number come first; a null role or
    text is empty.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = F.array_sort(F.collect_set(turn))
    return turns.groupBy("conv_id").agg(F.transform(ordered, lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def common_turns(a: Column, b: Column) -> Column:
    """How many first turns two conversations share."""
    same = F.zip_with(a, b, lambda x, y: x.isNotNull() & y.isNotNull() & x.eqNullSafe(y))
    first_difference = F.array_position(same, False)
    return F.when(first_difference > 0, first_difference - 1).otherwise(F.size(same)).cast("int")


def _after(turns: Column, n: Column) -> Column:
    return F.slice(turns, n + 1, F.greatest(F.size(turns) - n, F.lit(0)))


def format_preferences(pairs: DataFrame, tokenizer_path: str, end_of_turn: int = END_OF_TURN) -> DataFrame:
    """Prompt and completions of every row of ``pairs``: ``pair_id``, ``chosen``, ``rejected`` (arrays of ``role``, ``text``).

    Returns ``pair_id``, ``prompt_turns``, ``prompt_ids``, ``chosen_ids``,
    ``chosen_mask``, ``rejected_ids``, ``rejected_mask`` and ``usable``, which is false
    when a side has nothing to learn, as when both conversations are the same. A null
    conversation counts as empty. Other columns are ignored; no row is dropped.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer_json = f.read()
    made: list[Tokenizer] = []

    @F.pandas_udf("ids array<int>, mask array<int>")
    def render(conversations: pd.Series) -> pd.DataFrame:
        if not made:
            made.append(Tokenizer.from_str(tokenizer_json))
            made[0].encode_special_tokens = True
        encode, rows = made[0].encode, []
        for turns in conversations:
            ids: list[int] = []
            mask: list[int] = []
            for turn in turns:
                head = encode(f"{turn['role']}:\n", add_special_tokens=False).ids
                body = [*encode(turn["text"] or "", add_special_tokens=False).ids, end_of_turn]
                ids += head + body
                mask += [0] * len(head) + [int(turn["role"] == LEARNED_ROLE)] * len(body)
            rows.append((np.array(ids, np.int32), np.array(mask, np.int32)))
        return pd.DataFrame(rows, columns=["ids", "mask"])

    empty = F.array().cast("array<struct<role:string,text:string>>")
    sides = pairs.select("pair_id", F.coalesce("chosen", empty).alias("chosen"), F.coalesce("rejected", empty).alias("rejected")) \
        .withColumn("shared", common_turns(F.col("chosen"), F.col("rejected")))
    drawn = sides.select("pair_id", F.col("shared").alias("prompt_turns"),
                         render(F.slice("chosen", F.lit(1), F.col("shared"))).alias("prompt"),
                         render(_after(F.col("chosen"), F.col("shared"))).alias("chosen"),
                         render(_after(F.col("rejected"), F.col("shared"))).alias("rejected"))
    return drawn.select("pair_id", "prompt_turns", F.col("prompt.ids").alias("prompt_ids"),
                        F.col("chosen.ids").alias("chosen_ids"), F.col("chosen.mask").alias("chosen_mask"),
                        F.col("rejected.ids").alias("rejected_ids"), F.col("rejected.mask").alias("rejected_mask"),
                        (F.array_contains("chosen.mask", 1) & F.array_contains("rejected.mask", 1)).alias("usable"))


def tokenizer_file(folder: str | None = None) -> str:
    """The byte-level BPE vocabulary in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
