"""Word lists in English, German, French and Spanish, and common given names."""

# Each language's most frequent function words.
STOP_WORDS = {
    "en": "a and are as at be by for from have in is it of on that the this to was with".split(),
    "de": "als auf das dem den der des die ein eine für im ist mit nicht sich und von zu".split(),
    "fr": "au avec dans de des du en est et la le les par pas pour que qui sur un une".split(),
    "es": "al con de del el en es la las lo los no para por que se su un una y".split(),
}
ALL_STOP_WORDS = tuple(
    sorted({word for words in STOP_WORDS.values() for word in words})
)

# English number words and gendered pronouns, which can change when a person's name does.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve fifteen twenty thirty forty
    fifty sixty seventy eighty ninety hundred thousand million
""".split()
PRONOUNS = "he she him her his hers himself herself".split()

# Units of length, mass, volume, time, speed, temperature and currency.
UNITS = """
    mm cm km meter meters metre metres kilometer kilometers inch inches foot feet yard yards
    mile miles mg kg gram grams kilogram kilograms ton tons ounce ounces pound pounds
    ml liter liters litre litres gallon gallons cup cups
    second seconds minute minutes hour hours day days week weeks month months year years
    mph kph celsius fahrenheit cent cents dollar dollars euro euros yen rupee rupees
""".split()

# Honorifics that precede a name.
TITLES = "Dr Frau Herr Miss Mlle Mme Mr Mrs Ms Prof Sr Sra".split()

# Common given names by script and typical gender, excluding names that are also ordinary words.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """
        Aisha Alice Amelia Anna Barbara Camille Carmen Chloé Claudia Elena Elizabeth Emily Emma
        Fatima Hannah Ingrid Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lucía Maria
        Marie Mary Monika Natalia Olivia Patricia Priya Sabine Sarah Sophie Susan Ursula
    """.split(),
    (
        "latin",
        "male",
    ): """
        Ahmed Alejandro Andreas Andrew Antoine Carlos Charles Daniel David Diego François Hans
        Hiroshi Jacques James Javier John José Joseph Juan Jürgen Klaus Luis Matthew Michael
        Miguel Mohammed Omar Paul Peter Pierre Rahul Richard Robert Stefan Thomas William
    """.split(),
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей".split(),
    ("greek", "female"): "Αικατερίνη Βασιλική Δήμητρα Ελένη Μαρία".split(),
    ("greek", "male"): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος".split(),
}
