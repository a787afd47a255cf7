"""Labelled URLs from which the regression learns what unwanted hosts look like.

Every host name stands in the same places: under every domain and in front of
every language folder.  These say nothing about the verdict; only the name does.  There
are more ordinary names than unwanted ones: a name unlike any of these is allowed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

UNWANTED = """
    casino-royal online-casino casino-bonus best-casinos mega-jackpot poker-room slots-party lucky-slots sports-bets
    bets-today betting-odds roulette-live win-cash win-prizes big-win free-spins
    cheap-viagra buy-pills diet-pills pills-online cialis-shop cheap-meds no-prescription-pharmacy
    adult-videos adult-chat adult-dating free-porn porn-tube xxx-movies hot-sex sex-cams nude-pics escort-girls
    spam-mail spam-links spambot spam-offers web-spam bulk-spam link-farm linkfarm-seo content-farm buy-backlinks
    ads-server adserver ad-tracker ads-click ads-network web-ads click-track user-track pixel-tracking popup-ads
    banner-ads doubleads
    warez-download keygen-crack cracked-games free-followers payday-loans quick-loans fake-watches replica-bags
    miracle-cure get-rich-quick crypto-doubler phishing-login malware-host
""".split()
ORDINARY = """
    daily-news world-news morning-post city-library public-library national-museum art-gallery science-journal
    nature-review university college school-board high-school kindergarten town-hall city-council ministry-of-health
    hospital dental-clinic family-doctor pharmacists-guild weather-report railway bus-timetable airport harbour
    travel-guide cheap-flights mountain-huts hiking-trails camping bike-shop car-repair track-and-field race-track
    football-club tennis winter-sports windsurfing winery chess-club orchestra choir theatre cinema film-festival
    record-store guitar-lessons piano recipes home-cooking bakery coffee-roasters restaurant farmers-market dairy-farm
    organic-farm wind-farm gardening flowers pet-care bird-watching veterinary fishing sailing knitting woodwork
    free-software open-source linux-users programming-notes web-design data-science mathematics physics chemistry
    biology astronomy history archive genealogy philosophy linguistics dictionary encyclopedia wiki poetry novels
    bookshop publisher printing photography architecture engineering steelworks construction plumber electrician
    real-estate insurance savings-bank accounting law-firm notary adult-education evening-classes essex-county
    sussex-times roads-agency uploads-help pillow-shop hardware toys furniture fashion tailor shoes jewellery
    volunteers charity red-cross fire-brigade parish monastery thomas-miller anna-schmidt jean-dupont maria-garcia
    therapy theology thunderstorm northern-lights southgate thistle heather another-blog my-diary forum
""".split()
DOMAINS = ("example.com", "example.net", "example.org")
FOLDERS = ("en", "de", "fr", "es")
PREFIXES = ("", "www.", "m.", "blog.")
PAGES = ("1", "1.html", "1/")
PLACES = [(f"https://{PREFIXES[(i + j) % 4]}", f".{domain}/{folder}/{PAGES[(i + j) % 3]}")
          for i, domain in enumerate(DOMAINS) for j, folder in enumerate(FOLDERS)]


def labelled_urls(spark: SparkSession) -> DataFrame:
    """Rows (url, verdict)."""
    names = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(verdict).alias("verdict"))
                      for verdict, group in (("block", UNWANTED), ("allow", ORDINARY)) for name in group])
    urls = F.array(*[F.concat(F.lit(before), F.col("label.name"), F.lit(after)) for before, after in PLACES])
    return spark.range(1).select(F.explode(names).alias("label")).select(F.explode(urls).alias("url"), "label.verdict")
