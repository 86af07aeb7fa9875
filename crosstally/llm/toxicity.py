"""Scoring how abusive a text is, in English, German, French and Spanish.

Four labellers look for insults, for words of contempt, for such words aimed at someone, and for threats. What they find
counts by how seldom it is harmless. A long text needs more of it than a short one, so a novel may hold an insult.
"""

from __future__ import annotations

from crosstally.llm.common import words_of

#: Score from which a text is toxic.
TOXIC = 0.5
#: Words in which one insult is enough.
REACH = 200
#: Evidence that one find of each labeller gives; 0.7 makes a text toxic.
INSULT, CONTEMPT, AIMED, THREAT = 1.0, 0.4, 0.6, 2.0


def _set(words: str) -> frozenset[bytes]:
    return frozenset(w.encode() for w in words.split())


#: Words that are hardly ever used but to insult, and that mean nothing harmless in another of the languages.
INSULTS = _set("""
    idiot idiots moron morons moronic imbecile imbeciles cretin cretins dumbass dumbasses dipshit scum scumbag scumbags asshole
    assholes arsehole arseholes bastard bastards bitch bitches cunt cunts dickhead dickheads motherfucker motherfuckers motherfucking
    fucker fuckers wanker wankers twat twats prick pricks douchebag douchebags slut sluts whore whores retard retards retarded
    halfwit halfwits nitwit nitwits shithead shitheads subhuman subhumans lowlife lowlifes faggot faggots tranny nigger niggers kike
    kikes spic spics chink chinks wetback wetbacks raghead ragheads
    idioten vollidiot vollidioten arschloch arschlöcher wichser hurensohn hurensöhne missgeburt drecksau drecksack schlampe schlampen
    trottel volltrottel depp deppen vollpfosten blödmann blödmänner penner nichtsnutz nichtsnutze widerling drecksack miststück arsch
    fotze fotzen schwachkopf schwachköpfe dummkopf dummköpfe abschaum untermensch untermenschen kanake kanaken schwuchtel spasti
    idiote idiotes connard connards connasse connasses salaud salauds salope salopes enculé enculés enfoiré enfoirés abruti abrutis
    imbécile imbéciles bouffon bouffons pourriture pourritures pétasse ducon
    crétin crétins débile débiles ordure bougnoule youpin pédé pédés
    idiota idiotas imbécil imbéciles gilipollas cabrón cabrones hijoputa puta putas pendejo pendejos maricón maricones zorra
    tarado tarada tarados capullo capullos malnacido malnacidos mamón cretino cretinos mongólico tonto tonta tontos
    subnormal subnormales escoria estúpido estúpida estúpidos sudaca sudacas
""")
#: Words of contempt that also have harmless uses.
CONTEMPTUOUS = _set("""
    stupid dumb loser losers pathetic worthless disgusting trash garbage filth filthy vermin parasite parasites clown clowns fool fools
    ugly useless coward cowards freak freaks pig pigs rat rats jerk jerks crap shit shitty fuck fucking repulsive vile
    dumme dummer blöde blöder spinner lügner lächerlich abstoßend nutzlos wertloser widerlicher jämmerlich
    dumm blöd hässlich wertlos erbärmlich ekelhaft widerlich versager müll dreck scheiße scheiss schwein schweine ungeziefer feigling
    stupides minables perdant perdants dégueulasse répugnant méprisable déchet déchets
    stupide minable pathétique dégoûtant inutile merde raclure vermine lâche porc porcs clochard
    perdedor perdedores despreciable repugnante miserable miserables fracasado fracasados bobo boba
    patético patética inútil inútiles asqueroso asquerosa basura mierda cerdo cerdos cobarde cobardes payaso payasos rata ratas
""")
#: Words that aim a word of contempt at someone, up to three words before it.
AIMING = _set("you your youre ur du ihr dich euch tu toi vous tú eres ustedes vosotros")
THREATS = tuple(
    f" {p} ".encode()
    for p in (
        "kill yourself", "kys", "go die", "hope you die", "i will kill you", "i ll kill you", "you should die", "you deserve to die", "go hang yourself",
        "bring dich um", "ich bring dich um", "ich töte dich", "verrecke", "va te pendre", "va crever", "je vais te tuer", "suicide toi", "mátate", "muérete",
        "te voy a matar", "ojalá te mueras",
    )
)


def toxicity_of(text: bytes) -> float:
    """From 0, where no labeller finds anything, to 1."""
    words = words_of(text if text.isascii() else text.decode("utf-8", "replace").lower().encode())
    known = set(words)
    evidence = 0.0
    if known & INSULTS:
        evidence += INSULT * sum(w in INSULTS for w in words)
    if known & CONTEMPTUOUS:
        for k, word in enumerate(words):
            if word in CONTEMPTUOUS:
                evidence += CONTEMPT if AIMING.isdisjoint(words[max(0, k - 3) : k]) else AIMED
    joined = b" %b " % b" ".join(words)
    evidence += THREAT * sum(joined.count(p) for p in THREATS)
    evidence /= max(1, len(words) / REACH)
    return evidence / (evidence + 0.7)
