"""Texts made up for the tests, odd ones included."""

import random

ODD = [
    None, "", " ", "\n\n \t\n", "one", "Two words", "\x1c\x85  no-break space is no blank", "a\x0bb\x0cc\rd\te",
    "line\nline\nline \n\n\nline\n", "x " * 400, "é" * 300 + " ü ß 你好 🙂 👩‍👩‍👧", "<s> </s> <unk> <0x41> ▁▁ ▁x", "\x00\x01 \x7f nul",
    "# * $ % & | < > ### ||| " * 5, "Same three words. " * 30, "w" * 9000, "  leading and trailing  ", "İstanbul ŞİŞLİ",
]


def made_up_texts(seed: int, n: int, vocabulary: int = 400, most: int = 120) -> list[str]:
    """Lines of invented words, some of them copied or edited from texts before."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefghijklmnoprstuvwz", k=rng.randint(1, 9))) for _ in range(vocabulary)]
    texts: list[str] = []
    for _ in range(n):
        own = rng.choices(words, k=rng.randint(1, most))
        kind = rng.random()
        if texts and kind < 0.15:
            texts.append(rng.choice(texts))
            continue
        if texts and kind < 0.55:
            own = rng.choice(texts).split()
            for _ in range(rng.randint(0, 4)):
                own[rng.randrange(len(own))] = rng.choice(words)
        if texts and kind > 0.8:
            quote = rng.choice(texts).split()
            own = own[:20] + quote + own[20:]
        texts.append("".join(w + rng.choice([" "] * 9 + ["\n"]) for w in own))
    return texts
