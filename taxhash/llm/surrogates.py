"""Replace personal data in documents by keyed surrogates of the same kind and form.

One entity gets the same surrogate wherever it is recognised, so references
between and inside documents survive; two entities never share one. A name that
a document gives in full once is recognised in all of that document, also where
only one of its words stands. A surrogate keeps
the form of its original: separators, letter case, country code, card checksum,
script and the gender of a given name.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from ipaddress import IPv4Address

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxhash.llm.repeats import NO_ID
from taxhash.llm.storage import stored

# Given names by script and gender, and family names by script. Names of the
# lists are recognised when a capitalised family name follows.
GIVEN_NAMES = {
    ("latin", "male"): """James Robert Michael William David Joseph Thomas Charles Christopher Matthew Anthony Steven Andrew Kenneth George Joshua
        Kevin Edward Jürgen Klaus Wolfgang Jacques Philippe François Javier Carlos Miguel Alejandro John Richard Daniel Mark Donald Paul Brian
        Ronald Timothy Jason Jeffrey Ryan Jacob Gary Nicholas Eric Jonathan Stephen Larry Justin Scott Brandon Benjamin Samuel Gregory Alexander
        Patrick Frank Raymond Jack Dennis Jerry Tyler Aaron Jose Adam Nathan Henry Zachary Douglas Peter Kyle Noah Ethan Jeremy Walter Keith Roger
        Terry Harold Sean Arthur Lawrence Dylan Jesse Bryan Billy Bruce Gabriel Joe Alan Juan Albert Willie Elijah Wayne Randy Vincent Philip
        Phillip Bobby Johnny Bradley Liam Oliver Lucas Owen Caleb Isaac Luke Ian Colin Graham Neil Nigel Simon Stuart Trevor Derek Geoffrey Hugh
        Ralph Roy Eugene Louis Russell Carl Craig Todd Howard Fred Frederick Ernest Martin Victor Theodore Leonard Leon Oscar Harry Alfred
        Bob Jim Tom Tim Mike Dave Steve Dan Ben Sam Matt Nick Greg Jeff Ken Ron Ted Tony Andy Charlie Jimmy Tommy Eddie Danny Hans Karl Heinz
        Dieter Helmut Günter Günther Manfred Horst Gerhard Werner Rolf Uwe Bernd Jörg Jens Stefan Thorsten Torsten Matthias Markus Andreas
        Sebastian Tobias Florian Felix Jonas Lukas Moritz Friedrich Johann Johannes Ludwig Otto Heinrich Wilhelm Kurt Ulrich Rainer
        Reinhard Pierre Michel André René Alain Bernard Claude Gérard Marcel Luc Laurent Olivier Nicolas Thierry Pascal Christophe Stéphane
        Sébastien Julien Guillaume Antoine Mathieu Étienne Henri Jean Yves Hugo Théo Gilles Didier Frédéric José Antonio Manuel Francisco Luis
        Jesús Pedro Ángel Fernando Jorge Alberto Rafael Diego Sergio Pablo Raúl Enrique Ramón Vicente Andrés Joaquín Eduardo Ricardo Roberto Mario
        Álvaro Óscar Rubén Iván Héctor Gustavo Emilio Ignacio Felipe João Paulo Giovanni Giuseppe Marco Luca Paolo Andrea Alessandro Matteo Lorenzo
        Stefano Francesco Pieter Willem Lars Sven Erik Nils Anders Magnus Bjørn Piotr Krzysztof Andrzej Tomasz Mohammed Mohamed Muhammad Ahmed
        Ahmad Ali Omar Hassan Hussein Ibrahim Yusuf Khalid Mustafa Mehmet Rahul Amit Sanjay Rajesh Vijay Arjun Ravi Suresh Hiroshi Kenji Takashi
        Ivan Dmitry Sergei Sergey Alexei Andrei Mikhail Nikolai Vladimir Boris Igor Oleg Yuri""".split(),
    ("latin", "female"): """Mary Patricia Jennifer Elizabeth Barbara Susan Jessica Margaret Emily Michelle Amanda Rebecca Sharon Cynthia Kathleen
        Amy Angela Sabine Ursula Brigitte Françoise Sophie Camille Carmen Pilar Lucía Guadalupe Gabriela Linda Sarah Karen Lisa Nancy Betty Sandra
        Ashley Kimberly Donna Carol Dorothy Melissa Deborah Stephanie Laura Helen Anna Brenda Pamela Nicole Samantha Katherine Emma Ruth Christine
        Catherine Debra Rachel Carolyn Janet Maria Heather Diane Julie Joyce Victoria Olivia Kelly Christina Lauren Joan Evelyn Judith Megan Cheryl
        Hannah Martha Jacqueline Frances Gloria Ann Teresa Kathryn Sara Janice Alice Doris Abigail Julia Judy Denise Marilyn Beverly
        Danielle Theresa Sophia Marie Diana Brittany Natalie Isabella Charlotte Alexis Kayla Jane Anne Ellen Lucy Clara Eleanor Florence Edith
        Emilia Sally Kate Katie Jenny Jill Wendy Tracy Tina Peggy Annie Molly Maggie Nina Irene Louise Audrey Vanessa Monica Veronica Claire Fiona
        Gillian Hilary Zoe Chloe Mia Ava Lily Ella Monika Petra Renate Helga Karin Ingrid Gisela Erika Christa Gudrun Heike Birgit Susanne Claudia
        Martina Silke Anja Katrin Kerstin Steffi Stefanie Johanna Katharina Lena Leonie Greta Heidi Hildegard Gertrud Elisabeth Margarete Franziska
        Nathalie Isabelle Sylvie Martine Monique Véronique Valérie Céline Aurélie Émilie Élodie Hélène Juliette Chantal Dominique Jeanne Amélie
        Manon Léa Chloé Inès María Josefa Isabel Dolores Ana Francisca Antonia Rosa Cristina Elena Raquel Beatriz Rocío Silvia Marta Paula
        Sofía Valentina Camila Mónica Verónica Alejandra Adriana Inés Giulia Francesca Chiara Federica Paola Giovanna Astrid Sigrid Freja
        Agnieszka Katarzyna Małgorzata Fatima Aisha Layla Zainab Maryam Ayşe Priya Anjali Sunita Deepa Kavita Yuki Yoko Keiko Olga Natalia Natasha
        Tatiana Irina Svetlana Ekaterina Ludmila""".split(),
    ("cyrillic", "male"): """Иван Дмитрий Сергей Алексей Андрей Михаил Николай Павел Александр Владимир Максим Евгений Юрий Виктор Олег Игорь Антон
        Роман Константин Артём Денис Илья Кирилл Никита Егор Пётр Борис Василий Григорий Виталий Станислав Вячеслав Анатолий Валерий Геннадий
        Леонид Степан Фёдор Тимофей Даниил Матвей Руслан Вадим Семён Яков""".split(),
    ("cyrillic", "female"): """Мария Елена Ольга Наталья Татьяна Ирина Светлана Анна Екатерина Анастасия Юлия Людмила Галина Марина Дарья Виктория
        Александра Ксения Полина Алина Валентина Надежда Нина Лариса Алла Тамара Евгения Оксана Яна Кристина Вероника Маргарита Софья Елизавета
        Варвара Лидия Зоя Раиса Жанна Диана""".split(),
}
FAMILY_NAMES = {
    "latin": """Baker Carter Cooper Fisher Foster Gardner Hughes Jenkins Lawson Mercer Morgan Palmer Parker Porter Quinn Rhodes
        Sawyer Spencer Turner Walker Weaver Wright Becker Hoffmann Krause Lehmann Vogel Dubois Lambert Moreau Rousseau
        Castillo Dominguez Fuentes Herrera Vargas""".split(),
    "cyrillic": "Кузнец Волк Соколь Лебед Козл Новик Мороз Павл Виноград Богдан".split(),
}
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Господин Госпожа".split()

# A given name after one of these belongs to a place or a church.
PLACES = ("San ", "Santa ", "Santo ", "São ", "Saint ", "St ", "St. ", "Sankt ", "Fort ", "Port ", "Lake ", "Mount ")
# Words that also stand in names and title-case headings; alone they are no mention of a person.
COMMON = set("""A About After All Also An And Are As At Be Because Been Before But By Can Could Did Do Does For From Get Had Has Have He Her Here
    His How I If In Into Is It Its Just Like May More Most My New No Not Now Of On One Only Or Our Out Over Says She Should So Some Such Than That
    The Their Then There These They This Those To Two Under Until Up Was We Were What When Where Which While Who Why Will With Would Yes You Your
    Aber Als Am Auch Auf Aus Bei Bis Da Das Dass Dem Den Der Des Die Diese Dieser Doch Ein Eine Er Es Für Hat Ich Ihr Im Ist Mit Nach Nicht Noch Nur
    Oder Ohne Sein Sich Sie Sind Um Und Von Vor Wann War Was Wenn Wer Wie Wir Wird Zu Zum Zur Au Aux Avec Ce Ces Cette Comme Dans De Du Elle Elles En
    Est Et Il Ils Je La Le Les Leur Mais Même Ne Nous On Ou Où Par Pas Plus Pour Quand Que Qui Sa Sans Se Ses Si Son Sont Sous Sur Tout Très Un Une
    Vous Al Así Aunque Como Con Cuando Del Desde Él El Ella Ellos Era Es Esta Este Esto Fue Ha Hay Las Lo Los Muy Más Ni Para Pero Por Porque Según
    Sin Sobre Son Su Sus También Una Uno Ya Без Был Была Было Были Вот Все Всё Вы Где Да Для До Его Ее Её Если Есть За Из Или Их Как Когда Кто Мы На
    Не Нет Но Об Он Она Они Оно От По При Так Также Там То Только Ты Уже Что Чтобы Эта Эти Это Этот""".split())

KIND_OF_GIVEN = {name: kind for kind, names in GIVEN_NAMES.items() for name in names}

_UPPER, _LOWER = ("".join(filter(test, map(chr, range(0x2000)))) for test in (str.isupper, str.islower))
_PART = rf"[{_UPPER}](?:['’][{_UPPER}])?[{_LOWER}]+(?:[{_UPPER}][{_LOWER}]+)*"
_WORD = rf"{_PART}(?:-{_PART})*(?!\w)"
NAME_WORD = re.compile(_WORD)
# All name words that follow, with initials and particles between them.
_MORE = rf"(?:[ \xa0](?:[{_UPPER}]\. ?)*(?:(?:von|van|zu|der|den|de|del|della|di|da|dos|la|las|los|le|bin|al) )*(?!(?:{'|'.join(TITLES)})\b){_WORD})+"
AFTER_GIVEN, AFTER_TITLE = re.compile(_MORE), re.compile(rf"\.?{_MORE}")

# Kind -> pattern; earlier kinds win where matches overlap. These are only tried
# on texts that have a digit.
PATTERNS = {
    "secret": r"""(?i:\b(?:token|secret|passwor[dt]|passwd|pwd|(?:api|access|private)[ _-]?key)\b["']?\s*[:=]\s*["']?)(?P<secret>[^\s"'<>,;]{8,})""",
    "hex": r"\b(?=[a-fA-F]*\d)(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})\b",
    "ip": r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?!\w|\.\d)",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "card": r"(?<![\w+])\d(?:[ -]?\d){12,18}(?!\w)",
    "ssn": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?(?:\(\d{1,5}\)[ .-]?)?\d{1,5}(?:[ .-]?\d{2,5}){1,4}|\(\d{2,5}\)[ .-]?\d{3,4}[ .-]?\d{3,5}|\d{3}[ .-]\d{3}[ .-]\d{4})(?!\w)",
}
NUMBERED = re.compile("|".join(f"(?P<{'the_' * (kind == 'secret')}{kind}>{pattern})" for kind, pattern in PATTERNS.items()))
# The two sides of an email address.
MAILBOX = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
MAIL_HOST = re.compile(r"(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}")
LETTERED_SECRET = re.compile(PATTERNS["secret"])

# Documents whose texts a task holds as Python strings at once.
ROWS_AT_ONCE = 500

Span = tuple[int, int, str, str]    # start, end, kind, canonical value


def find_entities(text: str) -> list[Span]:
    """The personal data of a text, in order and without overlaps."""
    found: list[Span] = []
    found += find_emails(text)
    if re.search(r"\d", text):
        for m in NUMBERED.finditer(text):
            kind = m.lastgroup if m["secret"] is None else "secret"
            start, end = m.span("secret") if kind == "secret" else m.span()
            if kind == "ip" and max(map(int, m.group().split("."))) > 255:
                continue
            found.append((start, end, kind, canonical(kind, text[start:end])))
    elif "=" in text or ":" in text:
        found += [(*m.span("secret"), "secret", canonical("secret", m["secret"])) for m in LETTERED_SECRET.finditer(text)]
    found += find_names(text)
    found.sort(key=lambda s: (s[0], -s[1]))
    kept, end = [], 0
    for span in found:
        if span[0] >= end:
            kept.append(span)
            end = span[1]
    return kept


def find_emails(text: str) -> list[Span]:
    """All email addresses, found from each @ outwards, so that long runs of letters are read once."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(MAILBOX))
        host = MAIL_HOST.match(text, at + 1) if start < at else None
        if host:
            found.append((start, host.end(), "email", text[start:host.end()].lower()))
        free = host.end() if host else at + 1
        at = text.find("@", free)
    return found


def find_names(text: str) -> list[Span]:
    """The words of all names that follow a title or start with a known given name, and their mentions elsewhere in the text."""
    places, known, end = set(), set(), 0
    for first in NAME_WORD.finditer(text):
        at, word = first.start(), first.group()
        titled = word in TITLES
        if at < end or not (titled or word.partition("-")[0] in KIND_OF_GIVEN and not text.endswith(PLACES, 0, at)) or text[at - 1:at].isalnum():
            continue
        more = (AFTER_TITLE if titled else AFTER_GIVEN).match(text, first.end())
        if more:
            end = more.end()
            for m in NAME_WORD.finditer(text, more.start() if titled else at, end):
                places.add(m.start())
                known.add(m.group())
    if not known:
        return []
    known -= COMMON
    return [span for m in NAME_WORD.finditer(text) if m.start() in places or m.group() in known and not text[m.start() - 1:m.start()].isalnum()
            for span in name_spans(m.start(), m.group())]


def name_spans(at: int, word: str) -> list[Span]:
    """A name word as one entity, or as several if it joins given names."""
    parts = word.split("-")
    if any(p not in KIND_OF_GIVEN for p in parts):
        return [(at, at + len(word), "family", word)]
    starts = [at + sum(len(p) + 1 for p in parts[:i]) for i in range(len(parts))]
    return [(start, start + len(p), "given", p) for start, p in zip(starts, parts, strict=True)]


def canonical(kind: str, value: str) -> str:
    """One spelling for all forms of an entity: separators and case do not count."""
    if kind in ("card", "ssn", "phone", "iban"):
        return re.sub(r"[^\w+]", "", value)
    return value.lower() if value.upper() == value and kind in ("secret", "hex") else value


def scramble(symbols: list[int], sizes: list[int], key: bytes, tweak: str) -> list[int]:
    """A keyed permutation of all symbol lists with these alphabet sizes."""
    half, out = (len(symbols) + 1) // 2, list(symbols)
    for turn in range(8):
        source, target = (range(half), range(half, len(out))) if turn % 2 else (range(half, len(out)), range(half))
        stream = hashlib.shake_256(key + repr((tweak, sizes, turn, [out[i] for i in source])).encode()).digest(4 * len(target) + 4)
        for n, i in enumerate(target):
            out[i] = (out[i] + int.from_bytes(stream[4 * n:4 * n + 4])) % sizes[i]
    return out


def disguise(value: str, key: bytes, tweak: str, fixed: int = 0, alphabet: str = "abcdefghijklmnopqrstuvwxyz") -> str:
    """Exchange letters for letters and digits for digits, but for the first ``fixed`` characters."""
    sets = [None if i < fixed else next((a for a in ((alphabet,) if len(alphabet) == 16 else ("0123456789", alphabet, alphabet.upper())) if c in a), None)
            for i, c in enumerate(value)]
    at = [i for i, a in enumerate(sets) if a]
    out = list(value)
    for i, s in zip(at, scramble([sets[i].index(value[i]) for i in at], [len(sets[i]) for i in at], key, tweak), strict=True):
        out[i] = sets[i][s]
    return "".join(out)


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def iban_rest(account: str) -> int:
    """1 for valid check digits."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97


def like(value: str, step: Callable[[str], str], trait: Callable[[str], object]) -> str:
    """Repeat a permutation until the result shares a trait with the value; still a permutation."""
    out = step(value)
    while trait(out) != trait(value):
        out = step(out)
    return out


def surrogate(kind: str, value: str, attempt: int, key: bytes) -> str:
    """The replacement of a canonical value; each attempt gives another one."""
    tweak = f"{kind}/{attempt}"
    if kind in ("given", "family"):
        script = "cyrillic" if "Ѐ" <= value[0] <= "ԯ" else "latin"
        if kind == "given":
            names = GIVEN_NAMES[KIND_OF_GIVEN[value]]
            shift = int.from_bytes(hashlib.shake_256(key + tweak.encode()).digest(4)) % (len(names) - 1) + 1
            return names[(names.index(value) + shift) % len(names)]
        names, draw = FAMILY_NAMES[script], hashlib.shake_256(key + f"{tweak}/{value}".encode()).digest(4 * (attempt + 1))
        parts = [names[int.from_bytes(draw[i:i + 4]) % len(names)] for i in range(0, len(draw), 4)]
        ending = "" if script == "latin" else "ова" if value.endswith("а") else "ов"
        return "-".join(p + ending for p in parts)
    if kind == "email":
        person, _, domain = value.rpartition("@")
        labels = domain.rpartition(".")
        return f"{disguise(person, key, tweak + domain)}@{disguise(labels[0], key, tweak + labels[2])}.example"
    if kind == "ip":
        octets = [int(x) for x in value.split(".")]
        return like(".".join(map(str, octets)), lambda v: ".".join(map(str, scramble([int(x) for x in v.split(".")], [256] * 4, key, tweak))),
                    lambda v: IPv4Address(v).is_private)
    if kind == "card":
        return like(value, lambda v: disguise(v, key, tweak, 1), luhn)
    if kind == "phone":
        return disguise(value, key, tweak, 2 if value.startswith("+") else 0)
    if kind == "iban":
        made = disguise(value, key, tweak, 4)
        return made if iban_rest(value) != 1 else f"{made[:2]}{98 - iban_rest(made[:2] + '00' + made[4:]):02}{made[4:]}"
    hexadecimal = kind != "ssn" and re.fullmatch("[0-9a-f]{16,}", value)
    return disguise(value, key, tweak, 0, "0123456789abcdef" if hexadecimal else "abcdefghijklmnopqrstuvwxyz")


def dressed(original: str, kind: str, replacement: str) -> str:
    """The replacement with the separators and the case of the original."""
    if kind in ("card", "ssn", "phone", "iban"):
        symbols = iter(replacement)
        return "".join(next(symbols) if re.match(r"[\w+]", c) else c for c in original)
    return replacement.upper() if original.upper() == original and kind in ("email", "secret", "hex") else replacement


def distinct_entities(documents: DataFrame) -> DataFrame:
    """(kind, value) of all personal data in the documents."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = sorted({span[2:] for text in batch.column(0) if text.is_valid for span in find_entities(text.as_py())})
            yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.string())], ["kind", "value"])

    return documents.select(F.col("text").cast("string")).mapInArrow(scan, "kind string, value string").distinct()


def attempts_without_collisions(documents: DataFrame, key: bytes) -> DataFrame | None:
    """(kind, value, attempt) of the entities whose first surrogate will not do; None if all will.

    A surrogate must differ from those of other entities of its kind and from
    every entity that occurs in the documents. Of entities with equal
    surrogates the least keeps it, and the others go on to their next attempt
    until none is left. Given names are exchanged within their list.
    """
    spark, moved = documents.sparkSession, False

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [surrogate(k, v, a, key) for k, v, a in zip(*(batch.column(n).to_pylist() for n in ("kind", "value", "attempt")), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(made, pa.string())], ["kind", "value", "attempt", "surrogate"])

    # surrogates are made once, in as many tasks as there are shuffle partitions: the rows are short, but slow to make
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    current = distinct_entities(documents).where("kind != 'given'").withColumn("attempt", F.lit(0))
    while True:
        named = stored(current.repartition(parts, "value").mapInArrow(name, "kind string, value string, attempt int, surrogate string"), "surrogates")
        originals = named.select("kind", F.col("value").alias("surrogate"), F.lit(True).alias("occurs"))
        # who keeps a shared surrogate: an earlier attempt, then the least value
        keeper = named.groupBy("kind", "surrogate").agg(F.min(F.struct("attempt", "value")).alias("keeper"))
        judged = stored(named.join(keeper, ["kind", "surrogate"]).join(originals, ["kind", "surrogate"], "left").select(
            "kind", "value", "attempt", (F.col("occurs").isNotNull() | (F.col("keeper.value") != F.col("value"))).alias("again")), "attempts")
        if judged.where("again").isEmpty():
            return named.where("attempt > 0").drop("surrogate") if moved else None
        moved = True
        current = judged.select("kind", "value", (F.col("attempt") + F.col("again").cast("int")).alias("attempt"))


def replace_personal_data(documents: DataFrame, key: bytes) -> DataFrame:
    """(row, text, n_replaced): each document as a struct, its new text and the count of replacements.

    Emails, secrets and keys, IP addresses, bank accounts, cards, social
    security and phone numbers, and names after a title or with a known given
    name are replaced, as are single words of these names elsewhere in the same
    document; all else stays as it is. The same ``key`` always gives
    the same surrogates for the same documents. A null text stays null.
    Repeated rows are replaced alike.
    """
    attempts = attempts_without_collisions(documents, key)
    rows = documents.select(F.struct("*").alias("row"), F.col("text").cast("string").alias("text"))
    if attempts is None:
        rows = rows.withColumn("moved", F.lit(None).cast("array<struct<kind:string,value:string,attempt:int>>"))
    else:
        rows = rows.join(_moved_in_documents(documents, attempts), (F.coalesce(F.col("row.doc_id").cast("long"), F.lit(NO_ID)) == F.col("doc"))
                         & (F.xxhash64("text") == F.col("sig")), "left").select("row", "text", "moved")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, ROWS_AT_ONCE) for b in batches for i in range(0, b.num_rows, ROWS_AT_ONCE)):
            texts, counts = [], []
            for text, moved in zip(batch.column("text").to_pylist(), batch.column("moved").to_pylist(), strict=True):
                spans = find_entities(text) if text else []
                if spans:
                    later, parts, at = {(m["kind"], m["value"]): m["attempt"] for m in moved or ()}, [], 0
                    for start, end, kind, value in spans:
                        parts += [text[at:start], dressed(text[start:end], kind, surrogate(kind, value, later.get((kind, value), 0), key))]
                        at = end
                    text = "".join(parts) + text[at:]
                texts.append(text)
                counts.append(len(spans))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string()), pa.array(counts, pa.int32())], ["row", "text", "n_replaced"])

    return rows.mapInArrow(scan, rows.select("row", "text", F.lit(0).alias("n_replaced")).schema)


def _moved_in_documents(documents: DataFrame, attempts: DataFrame) -> DataFrame:
    """(doc, sig, moved): the attempts that the entities of each document need."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(d, s, *e) for d, s, t in zip(*(batch.column(n).to_pylist() for n in ("doc", "sig", "text")), strict=True)
                     for e in {span[2:] for span in find_entities(t or "")}]
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.string(), pa.string()))],
                                             ["doc", "sig", "kind", "value"])

    mentions = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), F.xxhash64(F.col("text").cast("string")).alias("sig"),
                                F.col("text").cast("string").alias("text")).mapInArrow(scan, "doc long, sig long, kind string, value string")
    return (mentions.join(attempts, ["kind", "value"]).distinct().groupBy("doc", "sig")
            .agg(F.collect_list(F.struct("kind", "value", "attempt")).alias("moved")))
