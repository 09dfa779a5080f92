"""Lower-case word lists for English, German, French and Spanish."""

import pyarrow as pa

# Articles, prepositions, conjunctions, question words and auxiliary verbs, one paragraph per language.
FUNCTION_WORDS = pa.array("""
    a after an and are as at be but by can do does each for from had has have how if in is it no not of on
    or that the then there this to was were what when where which who why will with

    als am auch auf aus bei das dass dem den der des die ein eine einen für im ist mit nach nicht sich sind
    und von wenn wie wird zu

    au avec ce dans de du en est et la le les ne par pas pour que qui sont sur un une

    al como con del el es las lo los para por se si su una y
    """.split())

# English number words.
NUMBER_WORDS = pa.array("""
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand
    million billion dozen half twice
    """.split())

# Units of length, mass, volume, time, speed, currency and proportion, one line per category.
UNITS = pa.array("""
    mm cm m km meter meters metre metres kilometer kilometers inch inches foot feet yard yards mile miles
    mg g kg gram grams kilogram kilograms ton tons oz ounce ounces lb lbs pound pounds
    ml l liter liters litre litres cup cups gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
    mph km/h m/s
    cent cents dollar dollars euro euros yen
    percent degree degrees
    """.split())

# English pronouns that may change when a person's name is substituted.
PRONOUNS = pa.array("he she they him her them his hers their theirs".split())
