from tablesync.operators import account_keys

from .conftest import rows


def test_numbers_are_gapless_and_permanent(spark, db):
    keys, seen = f"{db}.keys", {}
    loads = [("members", ["a", "b", "", None, "b"]), ("events", ["b", " b", "B", *map(str, range(3000))]), ("events", ["b", "B"]), ("none", [None]), ("coupons", ["z", "a"])]
    for name, accounts in loads:
        table = spark.createDataFrame([(at, account, "x") for at, account in enumerate(accounts)], "id long, open_id string, extra string")
        new = account_keys.number_accounts(spark, table, keys, name)
        found = {row.open_id: (row.account_key, row.first_table) for row in spark.table(keys).collect()}
        assert sorted(key for key, _ in found.values()) == list(range(1, len(found) + 1))
        assert seen.items() <= found.items() and len(found) == len(seen) + new
        assert {first for account, (_, first) in found.items() if account not in seen} <= {name}
        assert set(found) == set(seen) | {account for account in accounts if account}
        seen = found
        copy = account_keys.with_account_keys(table, spark.table(keys))
        assert copy.columns == ["id", "account_key", "extra"]
        assert rows(copy) == sorted(((at, seen.get(account, (None,))[0], "x") for at, account in enumerate(accounts)), key=lambda r: tuple((x is None, str(x)) for x in r))
