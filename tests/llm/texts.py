"""Synthetic text generators and edge-case rows that every operator must handle."""

import random
import re


def generate_text(seed, n_words, vocabulary=5000):
    word_ids = random.Random(seed).choices(range(vocabulary), k=n_words)
    return " ".join(f"w{n}é" if n % 7 == 0 else f"w{n}" for n in word_ids)


def with_edits(text, stride, prefix="edited"):
    words = text.split()
    words[stride // 2 :: stride] = [
        f"{prefix}{n}" for n in range(len(words[stride // 2 :: stride]))
    ]
    return " ".join(words)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n "),
    (None, "a row without an id"),
    (None, None),
    (9004, "one id for two texts"),
    (9004, "the other text of that id"),
    (9005, "a row that is repeated"),
    (9005, "a row that is repeated"),
    (-(2**63), "the least id \0 \U0001f600"),
    (2**63 - 1, "x" * 100_000),
    (9006, generate_text("long", 40_000)),
]
