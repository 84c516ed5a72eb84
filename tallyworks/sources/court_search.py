"""HTTP transport to the courts' search service."""

import json
import time
from dataclasses import dataclass, field
from http import HTTPStatus
from http.client import HTTPException
from urllib import request
from urllib.error import HTTPError
from urllib.parse import quote


@dataclass(frozen=True)
class CourtSearchClient:
    """Posts one search per case and returns its status and body, or two nulls if no answer came.

    A failure concerns one case only and is reported, not raised: a failed task would repeat all
    the requests that it had already made.

    Attributes:
        url_template: Address of a court's search endpoint, with ``{court}`` in place of its alias.
        attempts: How often to ask while the service is unreachable, overloaded or failing.
        pause_seconds: The wait before the second attempt; it doubles each time.
    """

    url_template: str
    api_key: str = field(repr=False)
    timeout_seconds: float = 30
    attempts: int = 3
    pause_seconds: float = 1

    def __call__(self, court: str, number: str) -> tuple[int | None, str | None]:
        status, body = self._post(court, number)
        for retry in range(self.attempts - 1):
            if (
                status is not None
                and status < 500
                and status != HTTPStatus.TOO_MANY_REQUESTS
            ):
                break
            time.sleep(self.pause_seconds * 2**retry)
            status, body = self._post(court, number)
        return status, body

    def _post(self, court: str, number: str) -> tuple[int | None, str | None]:
        search = request.Request(
            self.url_template.format(court=quote(court, safe="")),
            data=json.dumps({"query": {"match": {"numeroProcesso": number}}}).encode(),
            headers={"Content-Type": "application/json"},
        )
        # An ordinary header would follow a redirect, and take the key to whatever host that names.
        search.add_unredirected_header("Authorization", f"APIKey {self.api_key}")
        try:
            with request.urlopen(search, timeout=self.timeout_seconds) as response:
                return response.status, response.read().decode(
                    "utf-8", errors="replace"
                )
        except HTTPError as refusal:
            return refusal.code, None
        except (OSError, HTTPException):
            return None, None
