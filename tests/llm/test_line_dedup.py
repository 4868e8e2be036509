import random
from collections import Counter

from helpers import documents, prose

from trustmark.llm.line_dedup import drop_boilerplate


def cleaned(spark, texts, hosts, **options):
    docs = documents(spark, texts, source=hosts)
    out = drop_boilerplate(docs, dropped="n", **options)
    assert out.columns == [*docs.columns, "n"]
    return {r.doc_id: (r.text, r.n) for r in out.collect()}


def test_a_line_goes_only_where_its_site_repeats_it(spark):
    texts = [f"Menu\n\nbody {i}\n Menu \nbody {i}" for i in range(10)] + [f"Menu\nother {i}" if i == 0 else f"other {i}" for i in range(30)]
    got = cleaned(spark, texts, ["a"] * 10 + ["b"] * 30)
    assert all(got[i] == (f"\nbody {i}\nbody {i}", 2) for i in range(10))
    assert all(got[i] == (texts[i], 0) for i in range(10, 40))


def test_share_is_exceeded_not_reached(spark):
    texts = ["top\nx%d" % i if i < 5 else "y%d" % i for i in range(50)]
    assert cleaned(spark, texts, ["a"] * 50, max_share=0.1)[0] == (texts[0], 0)
    assert cleaned(spark, texts, ["a"] * 50, max_share=0.09)[0] == ("x0", 1)


def test_odd_pages(spark):
    long = prose(3, 20000)
    texts = [None, "", "\n \n", *["copy\nof one page"] * 8, f"copy\n{long}"]
    got = cleaned(spark, texts, [None] * len(texts))
    assert got[0] == (None, 0) and got[1] == ("", 0) and got[2] == ("\n \n", 0)
    assert all(got[i] == ("copy\nof one page", 0) for i in range(3, 11))
    assert got[11] == (long, 1)
    assert drop_boilerplate(documents(spark, ["a"]).limit(0)).count() == 0


def test_near_copies_of_a_page_keep_their_content(spark):
    story = [f"part {i} of the story" for i in range(20)]
    copies = ["\n".join(["Menu", *story[:i], f"edited {i}", *story[i + 1 :]]) for i in range(20)]
    others = [f"Menu\n{prose(i, 30)}" for i in range(38)]
    thin = ["Menu\nHome and news and help\nnote 1"] + [f"Home and news and help\n{prose(i, 30)}" for i in range(50, 60)]
    texts = copies + others + thin
    got = cleaned(spark, texts, ["a"] * len(texts))
    assert all(got[i] == (t.removeprefix("Menu\n"), 1) for i, t in enumerate(copies + others))
    assert got[58] == ("note 1", 2)


def test_menus_go_from_pages_that_are_mostly_menu(spark):
    texts = ["\n".join([*(f"Menu item {k}" for k in range(12)), prose(i, 20).replace("\n", " ")]) for i in range(60)]
    got = cleaned(spark, texts, ["a"] * 60)
    assert all(got[i] == (t.splitlines()[-1], 12) for i, t in enumerate(texts))


def brute_force(texts, hosts, share, least):
    """Counts the pages of every line of every site, and those that aren't near copies again."""
    lines = [[x.strip(" ") for x in (t or "").split("\n")] for t in texts]

    def frequent(pages, total):
        counts = Counter(x for i in pages for x in set(lines[i]) if x)
        return {x for x, n in counts.items() if n >= least and n > share * total}

    out = {}
    for host in set(hosts):
        pages = [i for i, h in enumerate(hosts) if h == host]
        found, near = frequent(pages, len(pages)), set()
        for i in pages:
            shared, own = (sum(len(x.split()) for x in lines[i] if (x in found) == inside) for inside in (True, False))
            near |= {i} if shared * 10 > 8 * (shared + 2 * own) else set()
        frames = frequent([i for i in pages if i not in near], len(pages)) & found
        for i in pages:
            gone = frames if i in near else found
            kept = [raw for raw, x in zip((texts[i] or "").split("\n"), lines[i]) if x not in gone]
            whole = texts[i] is None or not any(x.strip(" ") for x in kept)
            out[i] = (texts[i], 0) if whole else ("\n".join(kept), len(lines[i]) - len(kept))
    return out


def test_same_as_counting_every_line(spark):
    pick = random.Random(8)
    menus = [" ".join(f"m{k}" for _ in range(pick.randrange(1, 6))) for k in range(12)]
    story = [f"part {i} of one story" for i in range(15)]
    texts, hosts = [], []
    for i in range(400):
        own = [prose(pick.randrange(10**6), pick.randrange(1, 9)) for _ in range(pick.randrange(4))]
        body = pick.sample(story, 14) if pick.random() < 0.3 else own
        texts.append(pick.choice([None, ""]) if pick.random() < 0.02 else "\n".join([*pick.sample(menus, pick.randrange(9)), "", *body]))
        hosts.append(pick.choice(["a", "a", "b", None]))
    for share in (0.05, 0.3):
        assert cleaned(spark, texts, hosts, max_share=share) == brute_force(texts, hosts, share, 5)
