"""URL filters: host and path rules first, a learned model for the rest."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.llm.grams import gram_hashes
from lakeworks.llm.sampling import fit_logistic, sigmoid

GRAM_BYTES = (3, 4, 5)
BUCKETS_LOG2 = 14

# Labelled URLs to train on, all invented: site names and paths that are
# typical of pages to leave out of a text corpus (medicines, gambling, adult
# sites, loans, prizes, copies of brands and software, link trade), and of
# ordinary pages in several languages.
UNWANTED = """
buy-viagra-online.test/order online-pharmacy.test/viagra pharma-discount.test/tablets generic-meds-store.test/cialis
rx-drugstore.test/no-prescription miracle-diet.test/buy weight-loss-secret.test/order slimming-tea-offer.test/now
best-slots.test/jackpot lucky-roulette.test/bonus poker-bonus.test/play vegas-jackpots.test/register bingo-bonus-club.test/join
sports-betting-tips.test/odds bet-now.test/signup livescore-betting.test/predictions tragamonedas-gratis.test/bono wetten-bonus.test/jetzt
adult-cams.test/live xxx-videos.test/hot sex-chat.test/join porn-tube.test/watch escort-girls.test/city nude-webcams.test/free
fast-loans.test/apply payday-loans.test/cash easy-money.test/earn get-rich-quick.test/system crypto-profit.test/double
bitcoin-doubler.test/invest forex-signals-vip.test/join prestamos-rapidos.test/dinero kredit-sofort.test/antrag
free-iphone.test/prize winner-prize.test/claim gift-card-generator.test/free lottery-winner.test/claim survey-rewards.test/win
replica-watches.test/sale fake-designer-bags.test/outlet discount-sneakers-outlet.test/sale luxury-replica.test/shop
download-crack.test/keygen torrent-movies.test/free warez-serials.test/download free-mp3-download.test/songs apk-mod-hack.test/unlimited
seo-backlinks.test/buy buy-followers.test/cheap bulk-email-lists.test/order link-exchange-directory.test/submit doorway-pages.test/keywords
popup-network.test/go click-redirect.test/out banner-exchange.test/show affiliate-offers.test/landing
""".split()
ORDINARY = """
news.test/en/1 daily-herald.test/politics city-library.test/books university.test/research/paper museum.test/exhibits
blog.gardening.test/en/2 recipes.test/soup travel-notes.test/fr/12 school.test/de/lessons weather.test/today
www.history.test/en/3.html docs.software.test/guide forum.cycling.test/thread/88 m.science.test/article/7 radio.test/program
hospital.test/contact council.test/minutes parliament.test/debates encyclopedia.test/wiki/river dictionary.test/word
theatre.test/season orchestra.test/concert blog.theory.test/en/44?page=2 photography.test/es/5 journal.test/volume/3
language.test/grammar mathematics.test/proof birds.test/atlas cooking.test/bread railway.test/timetable
garden.test/plants tennis.test/results architecture.test/bridges poetry.test/en/9 local-news.test/en/77
diario-local.test/deportes la-gaceta.test/cultura periodico.test/economia biblioteca.test/libros universidad.test/facultad
zeitung.test/wirtschaft stadtarchiv.test/geschichte wetterdienst.test/heute volkshochschule.test/kurse tageblatt.test/sport
journal-regional.test/actualites bibliotheque.test/livres musee.test/collections mairie.test/services gazette.test/monde
health-ministry.test/vaccines central-bank.test/statistics chess-club.test/games football-league.test/table women-in-science.test/people
open-source.test/download/manual film-institute.test/reviews public-radio.test/live bookshop.test/poetry farmers-market.test/prices
""".split()


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for URLs of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    url = F.coalesce(url, F.lit(""))
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return (F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), upper, lower),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


class UrlModel:
    """Logistic regression on hashed n-grams of host and path.

    Both parts get marks of their own, so an n-gram of a host is another
    feature than the same one in a path.
    """

    def __init__(self, labelled: pd.DataFrame, penalty: float = 1e-4, ordinary_weight: float = 3.0):
        """``labelled`` has ``host``, ``path`` and ``blocked`` (0 or 1).

        Ordinary URLs weigh more, as they are the more frequent kind.
        """
        x = np.zeros((len(labelled), 1 << BUCKETS_LOG2), np.float32)
        rows, found, size = self._features(pa.array(labelled["host"]), pa.array(labelled["path"]))
        x[rows, found] = size
        blocked = labelled["blocked"].to_numpy(np.float64)
        self.weights = fit_logistic(x, blocked, np.where(blocked == 1, 1.0, ordinary_weight), penalty, rounds=200)

    @staticmethod
    def _features(hosts: pa.Array, paths: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found = [np.zeros(0, np.int64)]
        for part, texts in enumerate((hosts, paths)):
            marked = pa.array([f"{'^$'[part]}{t}{'^$'[part]}" for t in texts.to_pylist()], pa.string())
            for rows, hashes in gram_hashes(marked, GRAM_BYTES):
                buckets = (hashes >> np.uint64(64 - BUCKETS_LOG2)).astype(np.int64)
                found.append(np.unique((rows << BUCKETS_LOG2) | (buckets ^ part)))
        pairs = np.unique(np.concatenate(found))
        rows = pairs >> BUCKETS_LOG2
        # Every URL has the same length as a vector, however long it is.
        size = 1 / np.sqrt(np.maximum(np.bincount(rows, minlength=len(hosts)), 1))
        return rows, pairs & ((1 << BUCKETS_LOG2) - 1), size[rows]

    def score(self, hosts: pa.Array, paths: pa.Array) -> np.ndarray:
        rows, found, size = self._features(hosts, paths)
        scores = sigmoid(np.bincount(rows, self.weights[:-1][found] * size, len(hosts)) + self.weights[-1])
        return np.where([bool(h) for h in hosts.to_pylist()], scores, 0.0)


def labelled_urls(unwanted: list[str] = UNWANTED, ordinary: list[str] = ORDINARY) -> pd.DataFrame:
    """The labelled ``host/path`` texts as a training table."""
    parts = [(*url.partition("/"), blocked) for blocked, urls in ((1, unwanted), (0, ordinary)) for url in urls]
    return pd.DataFrame([(host.removesuffix(".test"), slash + path, blocked) for host, slash, path, blocked in parts],
                        columns=["host", "path", "blocked"])


def filter_urls(pages: DataFrame, rules: list[UrlRule], labelled: pd.DataFrame | None = None,
                id_column: str = "page_id", url_column: str = "url", threshold: float = 0.5) -> DataFrame:
    """``<id>, host, path, rule, verdict, score``: whether each URL is allowed.

    Of the rules that fit a URL the longest one (host and path together)
    decides.  Where none fits, the model blocks URLs that score
    ``threshold`` or more.  Null URLs and URLs without ``://`` have an
    empty host and path, fit no rule and score 0.  Repeated rows get the
    same verdict, and an empty table gives an empty result.
    """
    host, path = host_and_path(F.col(url_column))
    parts = pages.select(F.col(id_column).alias("id"), host.alias("host"), path.alias("path"))
    model = UrlModel(labelled_urls() if labelled is None else labelled)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(model.score(batch.column(1), batch.column(2)))],
                [*batch.schema.names, "score"])

    kind = pages.schema[id_column].dataType.simpleString()
    scored = parts.mapInArrow(score, f"id {kind}, host string, path string, score double")
    rule, verdict = F.lit(None).cast("string"), F.when(F.col("score") >= threshold, "block").otherwise("allow")
    for r in sorted(rules, key=lambda r: len(r.text)):
        fits = ((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path)
        rule, verdict = F.when(fits, r.text).otherwise(rule), F.when(fits, r.verdict).otherwise(verdict)
    return scored.select(F.col("id").alias(id_column), "host", "path", rule.alias("rule"),
                         verdict.alias("verdict"), "score")
