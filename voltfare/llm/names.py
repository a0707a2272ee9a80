"""Personal name lexicons by script: common names, declension rules and components for generating synthetic names."""

import unicodedata
from dataclasses import dataclass

FEMALE, UNKNOWN, MALE = 1, 0, -1
NAME_KINDS = GIVEN_NAME, FAMILY_NAME = "given_name", "family_name"


@dataclass(frozen=True)
class ScriptLexicon:
    """Common lowercase names, plus syllables and endings for synthetic names. Each field is a space-separated list."""

    female: str
    male: str
    family: str
    syllables: str
    female_endings: str
    male_endings: str
    family_endings: str
    # Feminine endings for gendered family names. The first corresponds to the first entry of ``family_endings``.
    female_family_endings: str = ""


SCRIPTS = {
    "LATIN": ScriptLexicon(
        female="""alice amelia anna barbara camille carmen charlotte chloé claire claudia elena elizabeth emily emma
        fatima hannah isabel isabelle jane jennifer jessica julia karen katharina laura linda lisa lucía margaret maria
        maría marie mary monika nathalie olivia patricia priya sabine sandra sarah sofia sophie susan ursula""",
        male="""ahmed alejandro alexander andreas andrew antonio carlos charles christopher daniel david diego françois
        george hans jacques james javier john jorge josé joseph juan jürgen klaus luis manuel matthew michael miguel
        mohammed nicolas pablo paul pedro peter philippe pierre richard robert stefan thomas william wolfgang""",
        family="""baker becker bernard brown carter clark davis dubois evans fernández fischer garcía gómez hoffmann
        johnson jones lambert laurent lópez meyer miller moreau müller novak patel rossi ruiz schmidt schneider smith
        taylor torres wagner walker weber wilson""",
        syllables="bal bel cor dal dar fer gal hal jor kal lan lor mar mel nor pel ral ros sel tal tor val ver wil",
        female_endings="a ia ina ella ette",
        male_endings="o us an ius ert",
        family_endings="son ton berg ez ley mann ard",
    ),
    "CYRILLIC": ScriptLexicon(
        female="анастасия анна дарья екатерина елена ирина людмила мария наталья оксана ольга светлана татьяна юлия",
        male="александр алексей андрей борис виктор владимир дмитрий иван игорь максим михаил николай павел сергей",
        family="волков иванов козлов кузнецов морозов новиков орлов павлов петров попов смирнов соколов",
        syllables="бел вел вер гор дар зар кал лад люб мил мир рад свет слав стан тих",
        female_endings="а ина ана",
        male_endings="ий ан ен",
        family_endings="ов ев ин",
        female_family_endings="ова ева ина ская",
    ),
    "GREEK": ScriptLexicon(
        female="αγγελική αικατερίνη βασιλική γεωργία δήμητρα ειρήνη ελένη ιωάννα μαρία σοφία",
        male="ανδρέας βασίλης γεώργιος γιάννης γιώργος δημήτρης κώστας νίκος παναγιώτης χρήστος",
        family="αντωνόπουλος γεωργόπουλος δημόπουλος νικολόπουλος παπαδόπουλος σταυρόπουλος",
        syllables="βαλ δαμ θεμ καλ λαμ μελ νικ παν σταμ τιμ φιλ χαρ",
        female_endings="ία ίνα ούλα",
        male_endings="ίνος έας ίων",
        family_endings="όπουλος άκης ίδης",
        female_family_endings="οπούλου άκη ίδου",
    ),
    "CJK": ScriptLexicon(
        female="芳 娜 静 丽 艳 娟 霞 婷 秀英 桂英 秀兰",
        male="伟 强 磊 军 勇 杰 涛 刚 建国 建军 志强",
        family="王 李 张 刘 陈 杨 黄 赵 吴 周 徐 孙 马 朱 胡 郭 何 林 罗 郑 梁 谢 宋 唐",
        syllables="安 春 东 海 嘉 金 庆 思 文 晓 欣 永 宇 子",
        female_endings="芳 娜 丽 娟 霞 婷",
        male_endings="伟 强 军 勇 涛 刚",
        family_endings="阳 孙 马 官",
    ),
}

# Honorifics that indicate a name, mapped to the gender they imply.
TITLES = {
    **dict.fromkeys(
        "mrs ms miss frau madame mme mlle señora sra srta doña госпожа κυρία 女士 小姐".split(),
        FEMALE,
    ),
    **dict.fromkeys(
        "mr herr herrn monsieur señor sr господин κύριος 先生".split(), MALE
    ),
    **dict.fromkeys("dr prof mx".split(), UNKNOWN),
}
GIVEN_NAMES = {
    name: gender
    for lexicon in SCRIPTS.values()
    for gender, names in ((FEMALE, lexicon.female), (MALE, lexicon.male))
    for name in names.split()
}
FAMILY_NAMES = {name for lexicon in SCRIPTS.values() for name in lexicon.family.split()}

# Words that are capitalized only because of their position in a sentence or heading.
FUNCTION_WORDS = set(
    """about after all also an and are as at because before but by dear for from he hello her hi his how however if in
    is it its later meanwhile my no not of on or our please she since so thanks that the their then there these they
    this to today was we what when where which while who why with yes yesterday you your
    das der die ein eine für im mit und von zu
    au dans de des du et la le les pour un une
    con del el en las los por""".split()
)
# Words that mark a capitalized phrase as the name of an institution, place, product, document or date.
NON_PERSON_WORDS = set(
    """academy agency airlines association bank church club college commission committee commons company corp
    corporation council department foundation gmbh group hospital inc institute library llc ltd ministry museum office
    party press school society systems team technologies union university
    airport avenue bay bridge city county east island islands kingdom lake mount new north ocean republic river road
    saint san south square states station street united valley west
    act agreement award conditions edition journal licence license magazine news notice policy prize reserved review
    service services software terms times version
    monday tuesday wednesday thursday friday saturday sunday
    january february september october november december""".split()
)

# Name endings per grammatical case, nominative first: Russian, Greek and the Latin-script genitive.
# A name uses the first row for its script whose nominative ending matches.
GIVEN_DECLENSIONS = {
    "CYRILLIC": (
        ("ия", "ии", "ии", "ию", "ией", "ии"),
        ("я", "и", "е", "ю", "ей", "е"),
        ("га", "ги", "ге", "гу", "гой", "ге"),
        ("ка", "ки", "ке", "ку", "кой", "ке"),
        ("а", "ы", "е", "у", "ой", "е"),
        ("ий", "ия", "ию", "ия", "ием", "ии"),
        ("й", "я", "ю", "я", "ем", "е"),
        ("ь", "я", "ю", "я", "ем", "е"),
        ("", "а", "у", "а", "ом", "е"),
    ),
    "GREEK": (("ος", "ου", "ο"), ("ς", "", ""), ("", "ς", "")),
    "LATIN": (("", "s"),),
}
# Russian family name endings: the masculine cases, followed by the feminine and plural forms.
FAMILY_DECLENSIONS = {
    **GIVEN_DECLENSIONS,
    "CYRILLIC": (("", "а", "у", "а", "ым", "е", "ой", "ы", "ых"),),
}


def inflect_name(name: str, kind: str) -> list[str]:
    """Return the name in each grammatical case, nominative first."""
    endings = next(
        (endings for endings in _declensions(name, kind) if name.endswith(endings[0])),
        ("",),
    )
    return [name.removesuffix(endings[0]) + ending for ending in endings]


def base_forms(word: str, kind: str) -> list[str]:
    """Return the possible base forms of an inflected name, shortest first, excluding the word itself."""
    bases = {
        word.removesuffix(ending) + endings[0]
        for endings in _declensions(word, kind)
        for ending in endings[1:]
    }
    valid_bases = (
        base
        for base in bases - {word}
        if len(base) > 2 and word in inflect_name(base, kind)
    )
    return sorted(valid_bases, key=lambda base: (len(base), base))


def script_name(char: str) -> str:
    """Return the first word of a character's Unicode name, which identifies the script for letters."""
    return unicodedata.name(char, "").partition(" ")[0]


def _declensions(name: str, kind: str) -> tuple[tuple[str, ...], ...]:
    return (FAMILY_DECLENSIONS if kind == FAMILY_NAME else GIVEN_DECLENSIONS).get(
        script_name(name[0]), ()
    )
