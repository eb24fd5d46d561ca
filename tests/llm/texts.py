"""Small invented texts with odd rows, shared by the tests of the text operators."""

import random
import re

WORD = re.compile("[^\x20\x09-\x0D]+")
SYLLABLES = "ka lo mi ter an sho vel dri pu ne".split()


def words(text):
    return WORD.findall(text or "")


def corpus(seed=5, n=60):
    """``doc_id -> text``: near and exact copies, shared passages, repeats, and odd texts."""
    rng = random.Random(seed)
    say = lambda k: " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(k))
    shared = say(25)
    docs = {i: say(rng.randint(1, 90)) for i in range(n)}
    for i in range(0, n, 7):
        docs[i] = docs[(i + 3) % n]
    for i in range(2, n, 9):
        docs[i] = f"{say(5)}\n{shared}\t{say(4)} {shared}"
    texts = [None, "", " \n\t ", "\xa0", "Ünïcode wörds here", "one two", "a " * 40, "x\x0by\x0cz\r\n q", docs[1] + "  ", (say(40) + "\n") * 3, say(30000)]
    return docs | {1000 + i: t for i, t in enumerate(texts)}


def table(spark, texts, **extra):
    """Documents with columns whose names the operators use themselves."""
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}", len(t or ""), 0.5, "x", 7) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score double, fingerprint string, copies int")
