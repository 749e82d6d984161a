"""Labelled URLs that the classifier of ``url_filter`` learns from.

The hosts are made up: names as betting, adult, drug, spam, advertising and fraud sites
have them, and as ordinary sites do, by topic and in four languages, some with the same letters
(``soundtrack``, ``essex-times``). Every name occurs under all domains and language paths alike, so only
the name can tell the two kinds apart. There are more ordinary names, so a name that
resembles neither kind is allowed.
"""

from __future__ import annotations

DOMAINS = ("example.com", "example.net", "example.org")
LANGUAGES = ("en", "de", "es", "fr")
PREFIXES = ("", "www.", "m.", "blog.")

UNWANTED = """
online-casino casino-royal lucky-casino casinos24 slots-bonus free-spins mega-jackpot
poker-cash sports-bets bets-today betting-odds best-bet big-win win-prizes lottery-win
adult-video adult-cams adults-only xxx-movies porn-tube hot-porn sex-chat live-sex nude-pics
escort-girls x-rated buy-pills diet-pills pills-online viagra-shop cheap-viagra cheap-meds
cheap-replica replica-watches payday-loans instant-loans free-money get-rich crypto-doubler
spam-mail seo-spam spam-links link-farm click-farm buy-followers ads-server popup-ads
banner-ads ads-click adserver ad-track user-track track-pixel clicktracker warez-zone
crack-keygen free-cracks torrent-crack phishing-login fake-login malware-download scam-offers
roulette-table blackjack-casino bonus-bets free-slots poker-bonus jackpot-win lotto-jackpot
xxx-cams porn-videos free-porn nude-cams sex-videos escort-sex adult-sex erotic-video
pills-shop steroids-online viagra-pills replica-bags quick-loans loans-now money-doubler
spam-bots mass-spam link-spam ads-network ads-tracker pixel-ads tracking-pixel tracker-net
warez-crack keygen-download torrent-warez phishing-mail fake-bank malware-host scam-win
""".split()

ORDINARY = """
garden-club city-library family-farm farmers-market soundtrack race-track road-works uploads
heads-up essex-times middlesex-college adult-education alphabet free-library windows-help
winter-sports window-shop cheap-flights linked-data history-museum weather-report theatre
northern-star southern-cross brother other-worlds father-and-son mathematics health-centre
the-nation station-house education national-park translation fashion-week cooking-recipes
bread-and-butter coffee-shop mountain-bikes running-shoes travel-notes island-ferry
railway-times harbour-news morning-post evening-echo science-today physics-forum chemistry
biology-notes astronomy open-source python-tips code-review linux-users data-journal
music-school piano-lessons guitar-tabs jazz-band opera-house film-review book-club poetry
short-stories art-gallery photo-album architecture interior-design furniture house-plans
home-repair car-repair bicycle-shop football-club tennis-court swimming chess-club board-games
puzzle-corner kindergarten primary-school university-press student-union language-course
dictionary encyclopedia town-hall parliament law-review tax-advice bank-holidays insurance
hospital dentist veterinary dog-training cat-lovers bird-watching wild-flowers forestry
river-trust ocean-research climate-data energy-saving solar-power engineering workshop
carpentry knitting sewing-patterns wedding-planner birthday-cards gift-ideas toy-store
grocery-list restaurant-guide wine-cellar bakery cheese-maker vegetarian local-history
genealogy archaeology philosophy theology volunteers charity-shop neighbourhood
plumber electrician gardener architect-office photographer translator-service accountant
notary tailor florist locksmith optician pharmacy midwife surgeon librarian shepherd
apple-orchard olive-oil sourdough espresso-bar noodle-house seafood spice-market tea-room
hedgehog butterfly salmon-fishing horse-stable beekeeping aquarium dinosaur elephant-park
lisbon vienna-tours oslo-guide montreal kyoto-walks nairobi-times dublin-diary prague-hotels
geometry grammar-lessons botany geology economics-review statistics-club linguistics geography
sailing rowing-club marathon cricket-scores handball fencing-school skiing climbing-wall
violin orchestra choir-practice ballet museum-friends sculpture pottery-class calligraphy
firefighters post-office city-council passport-help bus-timetable road-safety recycling water-board
stadtbibliothek gemeinde-nachrichten handwerk-meister wanderwege kochrezepte buchhandlung
sportverein kindergarten-sonne wetterbericht zeitung-heute gartenfreunde musikschule
biblioteca-central noticias-del-dia recetas-caseras universidad ayuntamiento escuela-de-idiomas
jardines-urbanos deportes-hoy museo-del-mar librerias tiempo-y-clima turismo-rural
bibliotheque-ville mairie-info recettes-faciles jardin-botanique ecole-de-musique randonnee
journal-du-matin cinema-club boulangerie patrimoine meteo-locale maison-des-jeunes
""".split()


def labelled_urls(without: frozenset[str] = frozenset()) -> list[tuple[str, str]]:
    """``url`` and ``verdict`` of every name under every domain and language path.

    URLs without a name, and one that is empty, are ordinary. Names in ``without`` are left out,
    to test on them.
    """
    bare = [(f"https://{prefix}{domain}/{language}/", "allow")
            for prefix in PREFIXES for domain in DOMAINS for language in LANGUAGES]
    return [("", "allow"), *bare] + [(f"https://{PREFIXES[(n + d + p) % len(PREFIXES)]}{name}.{domain}/{language}/", verdict)
            for names, verdict in ((UNWANTED, "block"), (ORDINARY, "allow"))
            for n, name in enumerate(names) if name not in without
            for d, domain in enumerate(DOMAINS)
            for p, language in enumerate(LANGUAGES)]
