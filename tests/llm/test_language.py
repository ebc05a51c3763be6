import random

from helpers_llm import ODD_TEXTS, documents

from mashtun.llm.language import LanguageFilters, fit_language_filters, identify_languages, ngrams

# Made-up syllables standing for three languages.
SYLLABLES = {"xa": "ka lo mi tu ne", "xb": "strö chte berg und wei", "xc": "ção nha que dos lhe"}


def texts(seed, n):
    rng = random.Random(seed)
    for _ in range(n):
        lang = rng.choice(list(SYLLABLES))
        words = ["".join(rng.choices(SYLLABLES[lang].split(), k=rng.randrange(1, 4))) for _ in range(rng.randrange(5, 60))]
        yield lang, " ".join(words)


def test_held_out_accuracy_and_odd_texts(spark):
    known, new = list(texts(1, 300)), list(texts(2, 200))
    training = documents(spark, [t for _, t in known] + [None, "no label"], lang=[x for x, _ in known] + ["xa", None])
    filters = fit_language_filters(training, docs_per_language=60)
    assert set(filters.languages) == set(SYLLABLES)
    asked = [t for _, t in new] + ODD_TEXTS
    rows = {r.doc_id: r for r in identify_languages(documents(spark, asked, lang_pred="clash"), filters).collect()}
    assert sum(rows[i].lang_pred == x for i, (x, _) in enumerate(new)) >= 196
    for i, text in enumerate(asked):
        letters = any(c.isalpha() for c in text or "")
        assert (rows[i].lang_pred == "und") == (not letters)
        assert 0 <= rows[i].score <= 1


def test_no_training_rows_learn_no_language(spark):
    filters = fit_language_filters(documents(spark, ["text"], lang=None))
    assert identify_languages(documents(spark, ["text"]), filters).first().lang_pred == "und"


def test_more_languages_than_a_word_has_bits(spark):
    # Made-up languages, each with a letter of its own.
    known = {f"x{i}": " ".join(chr(0x4E00 + i) * n for n in range(1, 9)) for i in range(130)}
    docs = documents(spark, list(known.values()), lang=list(known))
    rows = identify_languages(docs, fit_language_filters(docs)).collect()
    assert {r.doc_id: r.lang_pred for r in rows} == dict(enumerate(known))


def test_a_filter_reports_all_its_ngrams():
    grams = {"a": ngrams("one two three"), "b": ngrams("three four")}
    filters = LanguageFilters.build(grams, positions=4096)
    assert (filters.false_positives() < 0.01).all()
    assert filters.decide("three four", filters.false_positives())[0] == "b"


def test_pieces_of_a_long_text_give_the_ngrams_of_the_whole():
    for text in [*filter(None, ODD_TEXTS), *(t for _, t in texts(3, 20))]:
        whole = "".join(c if c.isalpha() else " " for c in f" {text.lower()} ")
        whole = " " + " ".join(whole.split()) + " " if whole.strip() else ""
        for piece in (1, 2, 3, 7, 1000):
            found = [g for part in ngrams(text, piece) for g in part.tolist()]
            assert len(found) == max(0, len(whole) - 2)
            assert found == [g for part in ngrams(whole, len(whole) + 2) for g in part.tolist()]


def test_filters_decide_by_most_of_the_ngrams():
    known = {"a": "one two three four", "b": "uno due tre quattro"}
    filters = LanguageFilters.build({x: ngrams(t) for x, t in known.items()})
    grams = {x: {g for part in ngrams(t) for g in part.tolist()} for x, t in known.items()}
    for text in ("three uno one", "due tre two", "two three quattro quattro quattro"):
        own = [g for part in ngrams(text) for g in part.tolist()]
        shares = {x: sum(g in grams[x] for g in own) for x in known}
        lang, score = filters.decide(text, filters.false_positives())
        assert lang == max(shares, key=shares.get)
        assert abs(score - shares[lang] / sum(shares.values())) < 1e-3
