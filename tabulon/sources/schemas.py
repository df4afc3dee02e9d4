"""Declared schemas of the input tables, so reads never depend on inference."""

from pyspark.sql.types import (BooleanType, DateType, DecimalType, DoubleType, IntegerType,
                               LongType, StringType, StructField, StructType, TimestampNTZType)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I, D = StringType(), LongType(), IntegerType(), DateType()

BILLIONAIRES = _schema(("person_name", S), ("final_worth", L), ("age", I), ("gender", S),
                       ("country_of_citizenship", S), ("category", S), ("self_made", BooleanType()),
                       ("philanthropy_score", I))
CASES_AFRICA = _schema(("country", S), ("confirmed_cases", L), ("suspected_cases", L), ("deaths", L))
CASES_NONAFRICA = _schema(("region", S), ("country", S), ("confirmed_cases", L))

MEMBER_FIELDS = [("first_name", S), ("last_name", S), ("contact_address", S), ("dob", D),
                 ("email_address", S), ("telephone_number", S), ("user_name", S), ("pwd", S),
                 ("date_joined", D), ("date_left", D)]
MEMBERS = _schema(("member_id", L), *MEMBER_FIELDS)
MEMBER_REQUESTS = _schema(("seq", L), ("action", S), ("member_id", L), *MEMBER_FIELDS,
                          ("requested_at", TimestampNTZType()))
CATALOGUE = _schema(("item_id", L), ("title", S), ("item_type", S), ("author", S),
                    ("year_of_publication", D), ("date_added", D), ("current_status", S), ("isbn", S))
LOANS = _schema(("loan_id", L), ("member_id", L), ("item_id", L), ("loan_date", D), ("return_date", D),
                ("written_at", TimestampNTZType()))
FINES = _schema(("fine_id", L), ("loan_id", L), ("amount_owed", DecimalType(19, 4)))

RATINGS = _schema(("user_id", L), ("movie_id", L), ("rating", I), ("timestamp", L))
MOVIES = _schema(("movie_id", L), ("title", S), ("genres", S))
USERS = _schema(("user_id", L), ("gender", S), ("age", I), ("occupation", I), ("zipcode", S))
LOCATION = _schema(("zip", S), ("zip_type", S), ("primary_city", S), ("state", S), ("county", S),
                   ("latitude", DoubleType()), ("longitude", DoubleType()),
                   ("estimated_population", L))

SCHEMAS = {
    "billionaires": BILLIONAIRES,
    "cases_africa": CASES_AFRICA,
    "cases_nonafrica": CASES_NONAFRICA,
    "members": MEMBERS,
    "member_requests": MEMBER_REQUESTS,
    "catalogue": CATALOGUE,
    "loans": LOANS,
    "fines": FINES,
    "ratings": RATINGS,
    "movies": MOVIES,
    "users": USERS,
    "location": LOCATION,
}
