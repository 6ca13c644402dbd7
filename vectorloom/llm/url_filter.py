"""URL filter: fixed rules first, then a logistic regression on character n-grams.

The regression reads hashed n-grams of host and path and is fitted on a small
table of labelled URLs. Everything runs in DataFrame functions and stock
``pyspark.ml`` stages.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorloom.session import read_table

ALLOW, BLOCK = "allow", "block"
#: A rule is a host and the start of a path. It covers the host and its subdomains.
RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}
#: Least chance of an unwanted address that is blocked.
BLOCK_CHANCE = 0.45
GRAM_SIZES = (4, 5, 6)
PLACES = 1 << 18

#: Labelled sites, made up for training: gambling, adult content, pills, spam and ad tracking are unwanted.
UNWANTED_SITES = """
casino casino-royal lucky-casino play-casino-online mega-casino casinoworld great-casino-club free-casino-bets grandcasino
casinobonus casino-games goldcasino casinogames-hub livecasino bestcasinos casinos24 vegas-casino poker poker-win texas-poker pokernight onlinepoker pokerroom
videopoker slots slots-jackpot freeslots slotmachine luckyslots big-win-slots jackpot jackpot-city megajackpot win-money-now
bets free-bets-today sports-bets online-betting betting-tips sportsbetting bestbets bets24 all-bets bet365days bettingodds megabets betting-king supabetting
livebets gamble gambling-online gamblers-choice roulette-wheel blackjack-online bingo-cash lottery-winner sportsbook
bookmakers-odds williambets adult adult-videos adult-chat adult-shows adultdating adultfilms adultcontent xxx xxx-adult
xxxvideos xxxmovies hotxxx freexxx xvideo xvideos-free porn free-porn porn-tube pornvideos pornmovies bestporn pornstars
amateurporn sex-dates freesex sexvideos sexcams sexchat hotsex livesex sexshop nude-girls nudes nudecams naked-pics
hotgirls-cam camgirls webcamgirls escort escort-girls escorts-city erotic-stories erotica milf-dates hookup-tonight
pills cheap-pills buy-pills-online diet-pills pills4all dietpills sleeping-pills pills-without-recipe viagra cheap-viagra
viagra-store buyviagra cialis cheapcialis generic-cialis pharmacy-no-prescription cheapmeds steroids-shop buy-steroids
weightloss-miracle miracle-cure replica-watches cheap-replica-watches fakewatches replicabags cheap-handbags payday-loans
quickloans-cash payday-cash payday4you fast-payday getrichquick earn-money-fast easy-money free-money-now freegiftcards free-iphone-winner
claim-your-prize crypto-doubler forex-robot spam spam-links seo-spam spam4you spammer bulkmailer spam-mailer spam-king-tools link-farm
buybacklinks content-farm click-farm clickbait-daily ads-server adserver adservice banner-ads bannerads popup-ads popads
ad-track adtracker trackads ads-click adclick ad-network track-clicks clicktracker pixel-track tracking-pixel cracked-software
warez warez-downloads keygen-crack free-cracks torrent-cracks
""".split()
WANTED_SITES = """
library city-library public-libraries daily-news evening-news morningpost weekly-times open-science weather weather-report
mountain-trails great-lakes-club garden-tips gardening music-history world-atlas free-software opensource cooking cooking-school
sports sports-results football-results online-courses best-recipes recipes tests university college-campus highschool
museum museum-guide old-books bookshop bookstore train-times railway-timetable health-service hospital dentist theatre
bird-watching birds another weathering nation national-park threshold stationery heather thorn river leather anthem hearth
gathering thesis thinking grammar worldmaps hours24 all-plants plants hills hillside films films4all cinema-guide leather-shoes
spain music4you port airport portland thinker brother southern northern feather together motherhood alphabet alphabetical alphabet-songs sherbets
better better-homes betterlife letters newsletter diabetes-care tibet-travel elizabeth-school sorbet between pillow pillows
pillar-church caterpillar pilot village-hall villas spam-filter antispam-tools hamspam-recipes essex sussex middlesex-hospital
unisex-clothing sextant-navigation classics classic-cars glass glasses grass massage-therapist passage ambassador assembly
document cocktail peacock hancock cucumber analysis analytics data-analyst canal therapist cross-stitch express-delivery
adobe-houses adventure address adelaide road-maps roads uploads downloads leads broadcast shadow academy readers threads
headlines roadside beads adulthood-research tracks racetrack track-and-field soundtracks
railtracks trackers-fitness click-and-learn clock banner-printing banners ribbon slot-cars timeslots pharmacy pharmacology
medicine medicines-agency vitamins loans-library student-loans mortgage-advice bank savings money-advice crypto-lecture
watches watchmaker clocks bags handbags-museum winner-awards prize nobel-prizes gift-ideas gifts phones iphone-repair
software keyboards cracks-in-concrete ice-crackers torrent-valley rivers camera cameras webcam-mountain camping campus girlsguides
girls-school boys-choir date-palms dates-and-figs hotels hotel-booking photos photography pictures video videos
video-lessons movies stories chat-room chatham tube-maps youtubers-guide government parliament ministry council court lawyers
police fire-station school kindergarten children toys games chess card-games boardgames puzzles bridge-club 
engineering physics chemistry biology mathematics history geography languages dictionary
encyclopedia wiki blog forum community shop store market supermarket bakery restaurant coffee tea wine beer brewery farm farmers
content-writing linked-data seo-guide mailing-list mail post-office server-admin networks cloud database python-tips
""".split()
#: Every labelled site is learned at each of these addresses, so that they tell nothing.
ADDRESSES = """
https://www.SITE.com/en/12        http://SITE.example.net/de/704.html    https://m.SITE.org/fr/3?page=2
http://blog.SITE.example.com/es/8 https://SITE.net/                      http://SITE.example.org/news/today#top
https://www.SITE.test/shop/item-5 http://m.SITE.example.com/en/196
""".split()


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path. Both are empty for NULL and for a URL without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, group), F.lit("")) for group in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest fitting rule, else NULL. ``rules`` is a list kept by hand: each rule is one comparison."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):  # the last one set is the longest
        domain, start = rule.split("/", 1)
        inside = (host == domain) | host.endswith("." + domain)
        found = F.when(inside & path.startswith("/" + start), rule).otherwise(found)
    return found


def character_grams(text: Column, mark: str) -> Column:
    """All n-grams of a text between two boundary signs, each with ``mark`` in front."""
    bounded = F.concat(F.lit("^"), text, F.lit("$"))
    grams = [
        F.when(
            F.length(bounded) >= size,
            F.transform(F.sequence(F.lit(1), F.length(bounded) - size + 1), lambda at, n=size: F.concat(F.lit(mark), F.substring(bounded, at, F.lit(n)))),
        ).otherwise(F.array().cast("array<string>"))
        for size in GRAM_SIZES
    ]
    return F.concat(*grams)


def _with_grams(urls: DataFrame, column: str = "url") -> DataFrame:
    host, path = url_parts(F.col(column))
    return urls.withColumn("url_grams", F.concat(character_grams(host, "h"), character_grams(path, "p")))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The built-in training table: ``url`` and ``label`` (1: unwanted)."""
    rows = [(site, 1.0) for site in UNWANTED_SITES] + [(site, 0.0) for site in WANTED_SITES]
    sites = spark.createDataFrame(rows, "site string, label double")
    addresses = F.explode(F.array(*map(F.lit, ADDRESSES))).alias("address")
    return sites.select("*", addresses).select(F.replace("address", F.lit("SITE"), F.col("site")).alias("url"), "label")


def fit_url_model(labelled: DataFrame) -> PipelineModel:
    """Fit the regression on a small table with ``url`` and ``label``."""
    hashing = HashingTF(inputCol="url_grams", outputCol="url_features", numFeatures=PLACES, binary=True)
    regression = LogisticRegression(
        featuresCol="url_features",
        labelCol="label",
        predictionCol="url_class",
        probabilityCol="url_chance",
        rawPredictionCol="url_margin",
        regParam=0.0003,
        standardization=False,
        maxIter=40,
    )
    return Pipeline(stages=[hashing, regression]).fit(_with_grams(labelled).coalesce(1))


def judge_urls(urls: DataFrame, model: PipelineModel, rules: dict[str, str] | None = None) -> DataFrame:
    """Adds ``host``, ``path``, ``rule``, ``unwanted`` (the model's chance) and ``verdict`` to rows with a ``url``.

    Columns of these names are replaced. A URL without host and path matches no
    rule and gets the model's verdict on an empty address. Repeated rows stay.
    """
    host, path = url_parts(F.col("url"))
    scored = model.transform(_with_grams(urls.drop("url_features", "url_class", "url_chance", "url_margin")))
    judged = scored.withColumns({"host": host, "path": path, "unwanted": vector_to_array("url_chance")[1]})
    judged = judged.withColumn("rule", matching_rule(F.col("host"), F.col("path"), RULES if rules is None else rules))
    verdicts = F.create_map(*[F.lit(x) for item in (RULES if rules is None else rules or {"": ALLOW}).items() for x in item])
    by_model = F.when(F.col("unwanted") >= BLOCK_CHANCE, BLOCK).otherwise(ALLOW)
    by_rule = F.when(F.col("rule").isNotNull(), verdicts[F.col("rule")])
    return judged.withColumn("verdict", F.coalesce(by_rule, by_model)).drop(
        "url_grams", "url_features", "url_class", "url_chance", "url_margin"
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page's URL."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    judged = judge_urls(pages, fit_url_model(labelled_urls(spark)))
    return judged.select("page_id", "host", "path", "rule", "verdict", "unwanted")
