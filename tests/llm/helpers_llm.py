"""Small document tables made up for the tests."""

import random

ODD_TEXTS = [
    None, "", " ", "\n\n", "a", "A  b\t c\r\n\n d ", "don't we'll I'M 12345 3.14 …", "naïve Straße ΣΑΣ ñandú İstanbul",
    "日本語のテキスト 한국어 العربية", "🙂🙂 👩‍👩‍👧 é  x y \x1c!\x1f z\x85", "<|endoftext|> <|startoftext|>",
    "x" * 5000, "ab " * 3000, "!" * 700 + " \t \n" * 40, " leading", "trailing   ",
]


def words(rng, n, stock=400):
    return " ".join("".join(rng.choice("aeioubdnrstl") for _ in range(2 + k % 7)) for k in (rng.randrange(stock) for _ in range(n)))


def documents(spark, texts, **columns):
    """A documents table; doc_id counts up, further columns are lists or constants."""
    rows = []
    for i, text in enumerate(texts):
        extra = [v[i] if isinstance(v, list) else v for v in columns.values()]
        rows.append((i, text, *extra))
    kinds = {"lang": "string", "source": "string", "n_chars": "long"}
    schema = ", ".join(["doc_id long", "text string", *(f"{c} {kinds.get(c, 'string')}" for c in columns)])
    return spark.createDataFrame(rows, schema)


def stock_of_texts(seed, n):
    rng = random.Random(seed)
    return [words(rng, rng.randrange(1, 120)) for _ in range(n)]
