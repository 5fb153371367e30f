"""Seed lexicon and character mappings for toxicity scoring."""

# Common insults and threats, grouped by weight. Lower-weight terms also have benign meanings.
INSULTS = {
    1.0: (
        "asshole",
        "bastard",
        "bitch",
        "cretin",
        "dumbass",
        "fuck you",
        "go to hell",
        "idiot",
        "idiots",
        "imbecile",
        "kill yourself",
        "moron",
        "morons",
        "piece of shit",
        "scum",
        "scumbag",
        "shut up",
        "arschloch",
        "dummkopf",
        "abruti",
        "connard",
        "gilipollas",
        "idiota",
    ),
    0.6: (
        "disgusting",
        "dumb",
        "jerk",
        "loser",
        "losers",
        "pathetic",
        "stupid",
        "ugly",
        "worthless",
    ),
    0.3: (
        "clown",
        "creep",
        "filthy",
        "fool",
        "freak",
        "garbage",
        "liar",
        "pig",
        "trash",
    ),
}

# Allowlist of benign phrases that contain a lexicon term.
ALLOWED_PHRASES = (
    "bastard sword",
    "circus clown",
    "class clown",
    "clown fish",
    "dumb luck",
    "freak accident",
    "garbage collection",
    "garbage collector",
    "guinea pig",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "pond scum",
    "scope creep",
    "soap scum",
    "trash bag",
    "trash can",
    "ugly duckling",
)

# Latin letters mapped to their Cyrillic, Greek and digit homoglyphs. The digit 1 can represent
# either i or l, so both letters are normalised to i.
HOMOGLYPHS = {
    "a": "аАαΑ4",
    "b": "вВΒ8",
    "c": "сС",
    "d": "ԁ",
    "e": "еЕεΕ3",
    "g": "ɡ9",
    "h": "һнНΗ",
    "i": "іІιΙıӏlL1",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМΜ",
    "n": "ηΝ",
    "o": "оОοΟ0",
    "p": "рРρΡ",
    "s": "ѕЅ5",
    "t": "тТτΤ7",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУγΥ",
    "z": "Ζ",
}

# Symbols that substitute for a letter when they appear inside a word.
SYMBOL_TO_LETTER = {"@": "a", "$": "s", "!": "i"}

# Zero-width characters: soft hyphen, zero-width space, non-joiner, joiner, word joiner, BOM.
INVISIBLE_CHARS = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
