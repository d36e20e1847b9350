"""Table schemas and the fixed values the pipeline must reproduce."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# Payload columns shared by bronze and silver, in table order.
ARTICLE_COLUMNS = [
    "titulo",
    "descricao",
    "url",
    "fonte",
    "data_publicacao",
    "conteudo_completo",
]

# The key that identifies one article in silver.
ARTICLE_KEY = ["titulo", "data_publicacao"]

ARTICLE_FIELDS = [
    StructField("id", LongType(), False),
    StructField("titulo", StringType()),
    StructField("descricao", StringType()),
    StructField("url", StringType()),
    StructField("fonte", StringType()),
    StructField("data_publicacao", TimestampNTZType()),
    StructField("conteudo_completo", StringType()),
]

SILVER = StructType(ARTICLE_FIELDS)
BRONZE = StructType(ARTICLE_FIELDS + [StructField("run_id", LongType(), False)])

FEED_RESPONSES = StructType(
    [
        StructField("response_id", LongType(), False),
        StructField("run_id", LongType(), False),
        StructField("request_id", LongType(), False),
        StructField("fetched_at", TimestampType(), False),
        StructField("http_status", IntegerType(), False),
        StructField("body", StringType(), False),
    ]
)

SEARCH_REQUESTS = StructType(
    [
        StructField("request_id", LongType(), False),
        StructField("run_id", LongType(), False),
        StructField("q", StringType(), False),
        StructField("language", StringType()),
        StructField("sort_by", StringType(), False),
        StructField("page", IntegerType(), False),
        StructField("requested_at", TimestampType(), False),
    ]
)

RECIPIENTS = StructType(
    [
        StructField("chat_id", StringType(), False),
        StructField("language", StringType()),
        StructField("keywords", ArrayType(StringType())),
        StructField("active", BooleanType()),
        StructField("subscribed_at", TimestampType(), False),
    ]
)

DELIVERY_LOG = StructType(
    [
        StructField("attempt_id", LongType(), False),
        StructField("run_id", LongType(), False),
        StructField("chat_id", StringType(), False),
        StructField("status_code", IntegerType()),
        StructField("attempted_at", TimestampType(), False),
        StructField("error", StringType()),
    ]
)

REJECTS = StructType(
    [
        StructField("response_id", LongType()),
        StructField("pos", IntegerType()),
        StructField("reason", StringType()),
        StructField("raw", StringType()),
        StructField("run_id", LongType()),
    ]
)

GOLD_SOURCES = StructType(
    [
        StructField("fonte", StringType()),
        StructField("qtd", LongType()),
        StructField("run_id", LongType()),
    ]
)

GOLD_TERMS = StructType(
    [
        StructField("termo", StringType()),
        StructField("qtd", LongType()),
        StructField("run_id", LongType()),
    ]
)

OUTBOX = StructType(
    [
        StructField("chat_id", StringType()),
        StructField("text", StringType()),
        StructField("parse_mode", StringType()),
        StructField("run_id", LongType()),
    ]
)

DIGESTS = StructType([StructField("text", StringType()), StructField("run_id", LongType())])

# A text for many people: it goes to everyone in the address lists 0, 1, ... ``lists`` - 1 of its batch.
MAILINGS = StructType(
    [
        StructField("text", StringType()),
        StructField("parse_mode", StringType()),
        StructField("lists", IntegerType()),
        StructField("run_id", LongType()),
    ]
)

ADDRESS_LISTS = StructType([StructField("list", IntegerType()), StructField("chat_ids", ArrayType(StringType()))])

# The articles that a run's digest shows.
DIGEST_ROWS = StructType(
    [
        StructField("pos", IntegerType()),
        StructField("id", LongType()),
        StructField("titulo", StringType()),
        StructField("url", StringType()),
        StructField("data_publicacao", TimestampNTZType()),
        StructField("run_id", LongType()),
    ]
)

# Body stored when an article carries no "content" key at all.
DEFAULT_CONTENT = "Conteúdo não disponível"

# First line of every digest message, followed by a blank line.
DIGEST_HEADER = "🔔 *Últimas Notícias:*\n\n"

# How the chat service is told to render the digest.
PARSE_MODE = "Markdown"

# Default keyword labels, in rule order: substring of the lowercased title -> label.
DEFAULT_TERM_RULES = [
    (1, "google", "Google"),
    (2, "ia", "IA"),
    (3, "samsung", "Samsung"),
    (4, "microsoft", "Microsoft"),
]

# Default search of the news feed.
DEFAULT_QUERY = "inteligência artificial"
DEFAULT_LANGUAGE = "pt"
DEFAULT_DIGEST_SIZE = 5
