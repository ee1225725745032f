"""Word lists and alphabets for detecting PII and generating synthetic replacements."""

# Common given names by script and gender. Names that are also common words are excluded.
GIVEN_NAMES = {
    ("Latin", "female"): (
        "Alice Amelia Anna Barbara Carmen Catherine Charlotte Chloé Claudia Elizabeth Emily Emma "
        "Fatima Giulia Hannah Isabel Jane Jennifer Jessica Julia Karen Katharina Laura Linda Lisa "
        "Lucía Margaret Maria María Marie Mary Monika Nancy Olivia Patricia Priya Rachel Sabine "
        "Sarah Sofia Sophie Susan Ursula"
    ).split(),
    ("Latin", "male"): (
        "Ahmed Alejandro Andrew Antonio Carlos Charles Christopher Daniel David Diego François "
        "George Giovanni Hans Henry Jacques James Javier John José Joseph Juan Jürgen Klaus Luis "
        "Marco Matthew Michael Miguel Nicolas Oliver Pablo Paul Peter Philippe Pierre Rahul "
        "Richard Robert Stefan Thomas William Wolfgang"
    ).split(),
    ("Cyrillic", "female"): (
        "Анастасия Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия"
    ).split(),
    ("Cyrillic", "male"): (
        "Александр Алексей Андрей Владимир Дмитрий Иван Игорь Максим Михаил Николай Павел Сергей"
    ).split(),
    (
        "Greek",
        "female",
    ): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Ιωάννα Μαρία Σοφία".split(),
    (
        "Greek",
        "male",
    ): "Βασίλης Γεώργιος Γιάννης Δημήτρης Ιωάννης Κώστας Νίκος Χρήστος".split(),
}

# Titles that indicate a name follows.
HONORIFICS = "Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Mx Prof Señor Señora Sr Sra".split()

# Case-insensitive context cues that precede a full name, date of birth or phone number.
NAME_CUES = ["full name", "je m['’]appelle", "me llamo", "mein name ist", "my name is"]
BIRTH_CUES = [
    "born",
    "born on",
    "date of birth",
    "dob",
    "geboren am",
    "nacid[ao] el",
    "née? le",
]
PHONE_CUES = "fax mobile phone tel telefon telephone teléfono tél téléphone".split()

# Street address suffixes.
STREET_TYPES = "Ave Avenue Blvd Boulevard Lane Rd Road Street Terrace".split()

# Country codes grouped by IBAN length.
IBAN_COUNTRIES = {
    15: ["NO"],
    16: ["BE"],
    18: ["DK", "FI", "NL"],
    20: ["AT", "EE", "LT", "LU"],
    21: ["CH", "HR", "LV"],
    22: ["BG", "DE", "GB", "IE"],
    24: ["CZ", "ES", "RO", "SE", "SK"],
    25: ["PT"],
    26: ["IS", "TR"],
    27: ["FR", "GR", "IT"],
    28: ["HU", "PL"],
}

# Surname suffixes that indicate gender and are therefore preserved in synthetic names.
GENDERED_ENDINGS = (
    "dóttir ev eva ov ova ová ska ski son ев ева ин ина ов ова ская ский ας ης ος ου"
).split()

# Replacement alphabets by character pattern. The first matching pattern is used.
ALPHABETS = {
    r"\p{N}": "0123456789",
    "[aeiouà-æè-ïò-öø-ü]": "aeiou",
    "[аеёиоуыэюяіїє]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрстфхш",
    "[αάεέηήιίοόυύωώ]": "αεηιο",
    r"\p{IsGreek}": "βγδζθκλμνπρτφχ",
    r"\p{IsArabic}": "بتجحدرسعفقكلمنهوي",
    r"\p{IsHebrew}": "אבגדהוזחטילסעקרשת",
    r"\p{IsDevanagari}": "कखगचजटडतदनपबमयरलवसह",
    r"\p{IsHan}": "王李张刘陈杨黄赵吴周徐孙马朱胡郭何林",
    r"\p{IsHiragana}": "あいうえおかきくけこさしすせそたなまら",
    r"\p{IsKatakana}": "アイウエオカキクケコサシスセソタナマラ",
    r"\p{IsHangul}": "김이박최정강조윤장임한오서신권황",
    ".": "bcdfghjklmnprstvwz",
}
