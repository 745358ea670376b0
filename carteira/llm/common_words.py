"""Long words that are common in technical and general texts, in five languages."""

WORDS = """
function specific required information additional different distributed software language applicable argument
permissions multiple compliance copyright limitations governing regarding functions following contributor licenses
returned exception specified original instance contains arguments expected attribute otherwise containing
implementation possible available parameter generated actually provided supported behavior standard sequence
directly reference dictionary attributes currently existing optional corresponding explicitly elements converted
characters equivalent variable internal character directory including subclass something underlying encoding
requires matching parameters compatibility defaults correctly returning versions handling automatically checking
anything override necessary supports relative provides instances representation previous resulting creating explicit
generate considered interface negative exceptions operation implemented trailing included includes extension
representing preserve operations variables integers conversion depending comparison position probably determine
appropriate constructor implement separate starting callable properly environment protocol metadata according
subclasses arbitrary associated documentation complete compatible replaced location contents expression iterator
precision duplicate deprecated difference filename represents specifying absolute possibly consistent represent
performance collection everything behaviour indicating remaining positional particular construct references
namespace indicates configuration backwards temporary property imported converting previously keywords generator
encodings assignment structure validate followed therefore condition algorithm consider beginning whitespace
backward definition signature connection incompatible modified positive warnings overflow addition constant
requested indicate intended installed properties relevant validation contained implementations specifies guaranteed
implements messages execution important preserved manually assigned formatting represented generally comments
iteration operator described produces identical creation examples external platform indexing fallback overridden
individual resolution determined processing comparing supplied descriptor registered formatted compiled callback
platforms internally changing together floating inferred contributors interpreter immediately functionality response
ordering sequences implicit operators inference repeated decorator deprecation accepted incorrect categorical
regardless combination suitable register distribution selected interpreted optionally alternative semantics produced
regression dimension importing embedded converts normalized compared potentially features directories silently
executed overrides extended computed equality categories statement timestamp expressions calculate normally
constants sometimes identifier problems recursive typically wrapping subsequent comparisons packages implementing
disabled initialized description ignoring appended allowing reported received separator unsigned continue separated
necessarily selection interval supposed supporting children replacement application slightly combinations inherited
generates designed dimensions unexpected recursion constructed applying infinite distinct international
internationally organisation organization administration administrator authentication authorization management
production development university government communication understanding customer employee responsibility
relationship professional opportunity experience technology community education transaction subscription
notification registration verification certificate encryption password username account network server service
security manager provider controller handler factory repository framework dashboard verantwortung entwicklung
gesellschaft unternehmen verwaltung zusammenarbeit veranstaltung wissenschaft bedingungen einstellungen benutzername
kennwort anmeldung geschwindigkeit möglichkeit sicherheit verbindung datenbank mitarbeiter selbstverständlich
bundesregierung versicherung ausbildung wirtschaft arbeitsplatz zwischen schlüssel beziehungsweise développement
gouvernement administrateur connaissance établissement environnement utilisateur immédiatement responsabilité
particulièrement fonctionnement enregistrement authentification entreprise naturellement desarrollo administración
información contraseña conocimiento departamento universidad inmediatamente establecimiento responsabilidad
funcionamiento autenticación configuración especialmente trabajadores organizaciones posibilidad desenvolvimento
administração informação conhecimento funcionário pagamento atendimento imediatamente estabelecimento
responsabilidade funcionamento autenticação configuração trabalhadores organizações possibilidade
""".split()
