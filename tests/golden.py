"""Two small landed batches with known results (listings made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json
import os

BATCH_1 = [
    {"itemId": "A", "itemCreationDate": "2025-07-10T10:00:00.000Z", "itemOriginDate": "2025-07-01T10:00:00.000Z",
     "leafCategoryIds": ["177"], "categories": [{"categoryName": "Laptops"}], "conditionId": "1000", "condition": "New",
     "price": {"value": "100.00", "currency": "USD"}, "seller": {"username": "s1", "feedbackScore": 10, "feedbackPercentage": "99.0"},
     "topRatedBuyingExperience": True, "availableCoupons": True, "priorityListing": True, "buyingOptions": ["FIXED_PRICE", "BEST_OFFER"],
     "thumbnailImages": [{"imageUrl": "a1"}], "additionalImages": [{"imageUrl": "a2"}, {"imageUrl": "a3"}],
     "shippingOptions": [{"shippingCostType": "FIXED", "shippingCost": {"value": "5.00", "currency": "USD"}},
                         {"shippingCostType": "FIXED", "shippingCost": {"value": "9.00", "currency": "USD"}}]},
    {"itemId": "B", "itemCreationDate": "2025-07-11T10:00:00.000Z", "leafCategoryIds": ["177"], "categories": [{"categoryName": "Laptops"}],
     "conditionId": "3000", "condition": "Used", "price": {"value": "200.00", "currency": "USD"},
     "seller": {"username": "s2", "feedbackScore": 5, "feedbackPercentage": "90.0"}, "topRatedBuyingExperience": False,
     "availableCoupons": False, "priorityListing": False, "buyingOptions": ["AUCTION"], "image": {"imageUrl": "b0"},
     "thumbnailImages": [{"imageUrl": "b1"}], "additionalImages": [{"imageUrl": "b1"}, {"imageUrl": "b2"}],
     "shippingOptions": [{"shippingCostType": "FIXED", "shippingCost": {"value": "5.01", "currency": "USD"}}]},
    {"itemId": "C", "itemCreationDate": "2025-07-12T10:00:00.000Z", "leafCategoryIds": ["177"], "categories": [{"categoryName": "Laptops"}],
     "conditionId": "1500", "condition": "Like New", "price": {"value": "300.00", "currency": "EUR"},
     "seller": {"username": "s1", "feedbackScore": 11, "feedbackPercentage": "99.0"}, "buyingOptions": ["FIXED_PRICE", "FIXED_PRICE"],
     "shippingOptions": [{"shippingCostType": "CALCULATED"}]},
    {"itemId": "D", "itemCreationDate": "2025-07-13T10:00:00.000Z", "leafCategoryIds": ["177"], "categories": [{"categoryName": "Laptops"}],
     "conditionId": "1000", "condition": "New", "price": {"value": "400.00", "currency": "CAD"}, "topRatedBuyingExperience": True,
     "buyingOptions": ["FIXED_PRICE"], "thumbnailImages": [{"imageUrl": "a1"}],
     "shippingOptions": [{"shippingCostType": "FIXED", "shippingCost": {"value": "0.00", "currency": "USD"}}]},
    {"itemId": "E", "itemCreationDate": "2025-07-14T10:00:00.000Z", "leafCategoryIds": [], "price": {"value": "500.00", "currency": "USD"},
     "seller": {"username": "s3", "feedbackScore": 1, "feedbackPercentage": "100.0"}, "availableCoupons": True},
    {"itemId": "X", "price": {"value": "1.00", "currency": "USD"}},
]

BATCH_2 = [
    {"itemId": "A", "itemCreationDate": "2025-07-10T10:00:00.000Z", "price": {"value": "90.00", "currency": "USD"}},
    {"itemId": "F", "itemCreationDate": "2025-07-14T12:00:00.000+02:00", "price": {"value": "50.00", "currency": "USD"}},
    {"itemId": "G", "itemCreationDate": "2025-07-15T13:00:00.000Z", "price": {"value": "60.00", "currency": "USD"},
     "seller": {"username": "s1", "feedbackScore": 12, "feedbackPercentage": "99.5"}},
    {"itemId": "H", "itemCreationDate": "2025-07-15T12:00:00.000Z", "price": {"value": "70.00", "currency": "USD"},
     "seller": {"username": "s2", "feedbackScore": 5, "feedbackPercentage": "90.0"}},
]

LOAD_1 = dt.datetime(2025, 7, 15, 6, 0, tzinfo=dt.timezone.utc)
LOAD_2 = dt.datetime(2025, 7, 16, 6, 0, tzinfo=dt.timezone.utc)


def land(folder: str, name: str, items: list[dict] | None, landed: dt.datetime) -> str:
    """Write one pretty-printed search response and stamp it with its landing time."""
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    body = {} if items is None else {"itemSummaries": items, "total": len(items)}
    with open(path, "w") as f:
        json.dump(body, f, indent=2)
    os.utime(path, (landed.timestamp(), landed.timestamp()))
    return path
