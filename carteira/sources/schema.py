"""Declared layout of every CRM table.

One :class:`TableSpec` per table carries what the rest of the library needs to
read, validate and change it: the Spark schema, NOT NULL columns, text length
limits, request defaults, foreign keys and the columns an update may replace.
Table, column and status names stay Portuguese because they are the names
the stored tables use.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(10, 2)
PERCENT = DecimalType(5, 2)
# Sums of money keep two decimals and widen by ten digits, as Spark and SQL do.
MONEY_SUM = DecimalType(20, 2)

_TYPES: dict[str, DataType] = {
    "id": LongType(),
    "fk": LongType(),
    "str": StringType(),
    "money": MONEY,
    "pct": PERCENT,
    "int": IntegerType(),
    "date": DateType(),
    "ts": TimestampNTZType(),
    "bool": BooleanType(),
}

# Marker for defaults that take the run time (``now``) or the run date (``today``).
NOW = "__now__"
TODAY = "__today__"


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    kind: str
    not_null: bool = False
    max_len: int | None = None
    default: object = None
    references: str | None = None


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[ColumnSpec, ...]
    # Columns an update request may replace; the rest keep their stored value.
    updatable: tuple[str, ...] = ()
    # Extra unique keys besides ``id``.
    unique: tuple[str, ...] = ()
    # Soft delete through ``ativo`` instead of removing rows.
    soft_delete: bool = False

    @property
    def schema(self) -> StructType:
        return StructType([StructField(c.name, _TYPES[c.kind], True) for c in self.columns])

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name}")

    @property
    def foreign_keys(self) -> dict[str, str]:
        return {c.name: c.references for c in self.columns if c.references}


def _c(name, kind, not_null=False, max_len=None, default=None, references=None) -> ColumnSpec:
    return ColumnSpec(name, kind, not_null, max_len, default, references)


ID = _c("id", "id", not_null=True)

TABLES: dict[str, TableSpec] = {
    spec.name: spec
    for spec in [
        TableSpec("clientes", (
            ID,
            _c("nome", "str", True, 255),
            _c("documento", "str", max_len=100),
            _c("whatsapp", "str", max_len=50),
            _c("email", "str", max_len=255),
        )),
        TableSpec("servicos", (
            ID,
            _c("cliente_id", "fk", references="clientes"),
            _c("titulo", "str", True, 255),
            _c("descricao", "str"),
            _c("valor_total", "money"),
            _c("prazo_entrega", "date"),
            _c("status", "str", max_len=50, default="Pendente"),
            _c("criado_em", "ts", default=NOW),
        )),
        TableSpec("financeiro", (
            ID,
            _c("servico_id", "fk", references="servicos"),
            _c("valor_recebido", "money"),
            _c("metodo_pagamento", "str", max_len=100),
            _c("data_pagamento", "ts", default=NOW),
        )),
        TableSpec("usuarios", (
            ID,
            _c("nome", "str", True, 255),
            _c("email", "str", True, 255),
            _c("senha_hash", "str", True, 255),
            _c("data_criacao", "ts", default=NOW),
            _c("ativo", "bool", default=True),
        ), unique=("email",)),
        TableSpec("departamentos", (
            ID,
            _c("nome", "str", True, 255),
            _c("descricao", "str", default=""),
            _c("ativo", "bool", default=True),
        ), updatable=("nome", "descricao"), soft_delete=True),
        TableSpec("funcionarios", (
            ID,
            _c("nome", "str", True, 255),
            _c("cargo", "str", max_len=255, default=""),
            # Departments are not always supplied with the employees, so the
            # reference is declared but not enforced.
            _c("departamento_id", "fk"),
            _c("data_admissao", "date"),
            _c("salario", "money"),
            _c("comissao_pct", "pct", default=0),
            _c("telefone", "str", max_len=50, default=""),
            _c("email", "str", max_len=255, default=""),
            _c("foto_url", "str", max_len=500, default=""),
            _c("ativo", "bool", default=True),
            _c("usuario_id", "fk", references="usuarios"),
        ), updatable=("nome", "cargo", "departamento_id", "data_admissao", "salario",
                      "comissao_pct", "telefone", "email", "foto_url"), soft_delete=True),
        TableSpec("produtos", (
            ID,
            _c("nome", "str", True, 255),
            _c("categoria", "str", max_len=255, default=""),
            _c("preco", "money", default=0),
            _c("custo", "money", default=0),
            _c("estoque_atual", "int", default=0),
            _c("estoque_minimo", "int", default=5),
            _c("unidade", "str", max_len=50, default="un"),
            _c("codigo_barras", "str", max_len=100, default=""),
            _c("ativo", "bool", default=True),
        ), updatable=("nome", "categoria", "preco", "custo", "estoque_atual", "estoque_minimo",
                      "unidade", "codigo_barras"), soft_delete=True),
        TableSpec("vendas", (
            ID,
            _c("funcionario_id", "fk", references="funcionarios"),
            _c("cliente_id", "fk", references="clientes"),
            _c("data_venda", "ts", default=NOW),
            _c("valor_total", "money", default=0),
            _c("desconto", "money", default=0),
            _c("metodo_pagamento", "str", max_len=100, default=""),
            _c("status", "str", max_len=50, default="Concluída"),
            _c("observacoes", "str", default=""),
        ), updatable=("funcionario_id", "cliente_id", "desconto", "metodo_pagamento", "status",
                      "observacoes")),
        TableSpec("itens_venda", (
            ID,
            _c("venda_id", "fk", references="vendas"),
            _c("produto_id", "fk", references="produtos"),
            _c("quantidade", "int", default=1),
            _c("preco_unitario", "money", default=0),
            _c("subtotal", "money", default=0),
        )),
        TableSpec("metas", (
            ID,
            _c("funcionario_id", "fk", references="funcionarios"),
            _c("tipo", "str", True, 100),
            _c("valor_meta", "money", default=0),
            _c("valor_alcancado", "money", default=0),
            _c("periodo", "str", max_len=50, default="Mensal"),
            _c("data_inicio", "date"),
            _c("data_fim", "date"),
            _c("status", "str", max_len=50, default="Ativa"),
        ), updatable=("funcionario_id", "tipo", "valor_meta", "periodo", "data_inicio",
                      "data_fim")),
        TableSpec("leads", (
            ID,
            _c("cliente_id", "fk", references="clientes"),
            _c("titulo", "str", True, 255),
            _c("valor", "money", default=0),
            _c("estagio", "str", max_len=50, default="Prospecção"),
            _c("responsavel_id", "fk", references="funcionarios"),
            _c("probabilidade", "int", default=20),
            _c("notas", "str", default=""),
            _c("origem", "str", max_len=100, default=""),
            _c("data_criacao", "ts", default=NOW),
            _c("data_atualizacao", "ts", default=NOW),
        ), updatable=("titulo", "valor", "estagio", "responsavel_id", "probabilidade", "notas",
                      "origem")),
        TableSpec("contatos", (
            ID,
            _c("cliente_id", "fk", references="clientes"),
            _c("tipo", "str", True, 50),
            _c("assunto", "str", max_len=255, default=""),
            _c("descricao", "str", default=""),
            _c("data_contato", "ts", default=NOW),
            _c("funcionario_id", "fk", references="funcionarios"),
            _c("resultado", "str", max_len=255, default=""),
            _c("proximo_passo", "str", max_len=255, default=""),
            _c("data_proximo_contato", "date"),
        )),
        TableSpec("compromissos", (
            ID,
            _c("titulo", "str", True, 255),
            _c("descricao", "str", default=""),
            _c("data_inicio", "ts", True),
            _c("data_fim", "ts"),
            _c("tipo", "str", max_len=50, default="Reunião"),
            _c("status", "str", max_len=50, default="Pendente"),
            _c("cliente_id", "fk", references="clientes"),
            _c("funcionario_id", "fk", references="funcionarios"),
            _c("local", "str", max_len=255, default=""),
            _c("data_criacao", "ts", default=NOW),
        ), updatable=("titulo", "descricao", "data_inicio", "data_fim", "tipo", "status",
                      "cliente_id", "funcionario_id", "local")),
        TableSpec("tickets", (
            ID,
            _c("cliente_id", "fk", references="clientes"),
            _c("titulo", "str", True, 255),
            _c("descricao", "str", default=""),
            _c("prioridade", "str", max_len=50, default="Média"),
            _c("status", "str", max_len=50, default="Aberto"),
            _c("funcionario_id", "fk", references="funcionarios"),
            _c("data_criacao", "ts", default=NOW),
            _c("data_resolucao", "ts"),
            _c("sla_horas", "int", default=24),
        ), updatable=("titulo", "descricao", "prioridade", "status", "funcionario_id",
                      "sla_horas")),
        TableSpec("campanhas", (
            ID,
            _c("nome", "str", True, 255),
            _c("tipo", "str", max_len=100, default=""),
            _c("data_inicio", "date"),
            _c("data_fim", "date"),
            _c("status", "str", max_len=50, default="Ativa"),
            _c("orcamento", "money", default=0),
            _c("descricao", "str", default=""),
            _c("leads_gerados", "int", default=0),
            _c("conversoes", "int", default=0),
        ), updatable=("nome", "tipo", "data_inicio", "data_fim", "status", "orcamento",
                      "descricao")),
    ]
}

# Tables that are kept as stored files; the other three are optional.
STORED_TABLES = ("clientes", "servicos", "financeiro", "usuarios", "funcionarios", "produtos",
                 "vendas", "itens_venda", "metas", "leads", "contatos", "tickets")


def spec(name: str) -> TableSpec:
    try:
        return TABLES[name]
    except KeyError:
        raise KeyError(f"unknown table {name!r}; known: {sorted(TABLES)}") from None
