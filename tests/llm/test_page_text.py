import numpy as np

from martworks.llm.page_text import ChainModel, features, main_text, page_blocks, train_on_pages

# Pages made up for the tests.
WORDS = "the quick brown fox jumps over the lazy dog and then it sleeps in the warm sun".split()


def page(rng, plain=False):
    say = lambda n: " ".join(rng.choice(WORDS, n)) + "."
    body = [say(rng.integers(8, 60)) for _ in range(rng.integers(2, 6))]
    article = "<h1>A &amp; B</h1>" + "".join(f"<p>{x}" for x in body)
    html = (f"<html><head><title>t</title><style>p{{}}</style></head><body><nav><ul><li><a href=x>Home</a><li><a href=y>News</a></ul></nav>"
            f"<article>{article}</article><footer>&copy; 2024 us</footer><script>var a='<p>no</p>'</script>")
    if plain:
        html = html.replace("nav>", "div>").replace("article>", "div>").replace("footer>", "div>")
    return html, "\n".join(["A & B", *body])


def test_articles_are_found_also_without_their_containers(spark):
    rng = np.random.default_rng(0)
    known = [page(rng) for _ in range(60)]
    new = [page(rng) for _ in range(20)] + [page(rng, plain=True) for _ in range(40)]
    frame = lambda x: spark.createDataFrame([(h, t) for h, t in x] + [(None, ""), ("", "")], "html string, want string")
    from pyspark.sql import functions as F
    model = train_on_pages(frame(known))
    rows = frame(new).select("want", main_text(F.col("html"), model).alias("got")).collect()
    right = [r.want == r.got for r in rows]
    assert all(right[:20]) and right[-1] and right[-2] and np.mean(right) > 0.9


def test_comments_and_notices_within_the_article_are_left_out():
    blocks = page_blocks("<main><p>a<br>b &lt; c</p><div class='cookie-notice'>d</div><section id=comments><p>e</section><p>f</main>g")
    assert [(b.text, b.main and not b.aside) for b in blocks] == [("a b < c", True), ("d", False), ("e", False), ("f", True), ("g", False)]


def test_viterbi_finds_the_best_chain():
    rng = np.random.default_rng(1)
    x = features(page_blocks("<p>a b c<p>d<li>e." * 3))
    for _ in range(20):
        model = ChainModel(rng.normal(size=x.shape[1]), rng.normal(size=(2, 2)) * 2)
        score = lambda s: sum(x[i] @ model.weights for i in range(len(s)) if s[i]) + sum(model.change[a, b] for a, b in zip(s, s[1:]))
        chains = [[i >> j & 1 for j in range(len(x))] for i in range(1 << len(x))]
        assert np.isclose(score(model.decode(x).astype(int).tolist()), max(map(score, chains)))
