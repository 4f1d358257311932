"""Column expressions for parsing and normalising URLs."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


def extract_host(url: Column) -> Column:
    """Extract the text after the first `://` up to `/`, `?` or `#`, with A-Z lower-cased. Empty if null or malformed."""
    return F.translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the text after the host up to `?` or `#`. Empty if the URL is null or malformed."""
    return _extract_url_part(url, 2)


def normalise_url(url: Column) -> Column:
    """Normalise a URL by removing the scheme, user info, default port and fragment. Null if it has no host."""
    host = F.regexp_replace(extract_host(url), r"^.*@|\.?(?::80|:443)?\z", "")
    path = F.coalesce(F.nullif(extract_path(url), F.lit("")), F.lit("/"))
    return F.when(
        extract_host(url) != "",
        F.concat(F.lit("://"), host, path, _extract_url_part(url, 3)),
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PATTERN, group), F.lit(""))
